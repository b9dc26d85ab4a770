"""Table schemas and readers: the library tables and raw service log files."""
