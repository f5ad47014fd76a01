"""Structured Streaming jobs: message ingest, publishing and live snapshots.

Every stream runs from a file source with a checkpoint in shared storage.
``trigger(availableNow=True)`` processes what has arrived and stops, which
suits scheduled runs; a restart on the same checkpoint reads only new files.
"""
