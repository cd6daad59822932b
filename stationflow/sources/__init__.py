"""Data sources and sinks: tables, topics, the archive, databases and the weather service."""
