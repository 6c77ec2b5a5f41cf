"""Structured Streaming jobs that incrementally update stored tables.

Each job is a class with a ``process`` method for one micro-batch and a method that reads its
result. ``basketwood.streaming.runner.process_available`` connects a job to a stream.
"""
