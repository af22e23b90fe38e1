"""Data quality checks on the extracts and legacy history, for errors that the loads would silently propagate."""
