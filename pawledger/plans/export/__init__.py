"""Export jobs that convert the hospitals' operational records into CSV files for the landing zone."""
