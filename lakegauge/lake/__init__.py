"""Data lake maintenance: listings, sync, retention, purges, compaction and usage reports.

A listing has one row per object, with ``object_path``, ``size_bytes`` and ``modified_at``.
"""
