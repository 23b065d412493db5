"""Readers and writers: stored tables, seller files, message logs and sinks."""
