"""Structured Streaming jobs: continuous ingest and continuously maintained reports.

Every job reads a landing folder as a file stream, keeps its progress (and
any aggregation state) in a checkpoint folder under the shared folder, and
can be stopped and restarted at any time. Jobs run with an ``availableNow``
trigger by default: they consume everything that has landed, then stop.
"""
