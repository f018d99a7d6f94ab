"""Sources and sinks: input tables, text files, topics, stored tables and databases."""
