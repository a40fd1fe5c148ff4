"""Structured Streaming jobs that read event files from a landing folder.

Events can arrive days late and sender clocks can be off by years, so no job drops rows by
watermark. State that grows with event volume is therefore persisted in tables, and Spark's state
store holds at most one row per user. Every job can restart without losing or duplicating rows.
"""
