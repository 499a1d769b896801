"""Hospital source data: column dialects, landed CSV files, export feeds and code lists."""
