"""Structured Streaming jobs that ingest new files and incrementally update a table.

The jobs use no watermarks: late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries. Each job stores its checkpoint next to its table and resumes from it on restart.
"""
