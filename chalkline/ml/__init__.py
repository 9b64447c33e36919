"""Models that predict whether an answer will be correct, and the metrics that compare them."""
