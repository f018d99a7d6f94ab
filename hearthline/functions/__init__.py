"""Column expressions: wall-clock time, numbers, statistics, JSON and CSV text."""
