"""Profiling of landed CSV files: headers, malformed lines and data types."""
