"""Data I/O: explicit schemas, Parquet and CSV inputs, and persisted result tables."""
