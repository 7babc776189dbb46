"""I/O for tables, raw CSV files, submissions and the shared working directory."""
