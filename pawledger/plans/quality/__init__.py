"""Data quality reports for the source feeds."""
