"""Data quality checks for the message feed and the sensors that produce the readings."""
