"""Readers and writers: Parquet tables, CSV exports, the drop folder and layer sinks."""
