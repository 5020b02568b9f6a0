"""Readers and writers: landed tables, topic logs, replay CSV lines and topic sinks."""
