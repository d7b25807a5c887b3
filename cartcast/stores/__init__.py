"""Parquet tables used by the streaming jobs: features, predictions and batch logs."""
