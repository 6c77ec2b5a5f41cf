"""End-to-end jobs that read from input paths and write to an output folder.

A batch job publishes its outputs as one run (see ``basketwood.storage.runs``) and returns it.
"""
