"""Structured Streaming forms of the jobs: file-fed streams, watermarks,
append and update outputs, keyed state and restartable checkpoints."""
