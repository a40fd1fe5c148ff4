"""Incremental mart updates that process only new events instead of running a full refresh.

Each merge function takes a ``sources.versioned.TableUpdate`` and a batch of events, and writes only
the changed rows. The first batch is the initial load of the full history. The same functions serve
scheduled batch jobs and streaming jobs.
"""
