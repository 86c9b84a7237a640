"""Sources and sinks for all file and database I/O."""
