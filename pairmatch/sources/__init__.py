"""Declared schemas, catalog readers and the file sinks of the matching jobs."""
