"""Learning analytics on Spark: profile answer logs, predict correctness and tutor students at scale."""

__version__ = "0.1.0"
