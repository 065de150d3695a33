"""Sources and sinks for topics, tables and files."""
