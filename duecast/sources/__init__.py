"""Data I/O: declared schemas, delimited files, stored tables and saved models."""
