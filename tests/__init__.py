"""Tests for the chalkline library."""
