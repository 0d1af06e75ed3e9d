"""Data I/O: declared schemas, Parquet and CSV readers, and warehouse storage."""
