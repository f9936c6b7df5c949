"""Readers and writers: stored tables, raw feed lines, streams and sinks."""
