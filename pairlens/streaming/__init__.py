"""Incremental versions of the jobs over a response log that keeps growing."""
