"""End-to-end batch jobs: each reads its inputs, runs the operators and writes its results to a directory."""
