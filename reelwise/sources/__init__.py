"""I/O for input tables, CSV files, models, run logs and scratch storage."""
