"""Spark ML models trained on the extracts and saved to the warehouse for later scoring."""
