"""Readers and writers for the text formats and tables used by the jobs."""
