"""Data sources and sinks: CSV landing directories, Parquet tables and scratch space."""
