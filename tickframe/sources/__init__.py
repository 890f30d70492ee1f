"""Data sources and sinks: the input tables, the data lake and the SQL catalog."""
