"""Predefined plans that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is an export with one Parquet table per input, such as ``geo_events.parquet``. Plans
that write tables use scratch storage, so they can run on any export without an existing lake.

Plans whose result can be expressed in SQL have a reference query of the same name under ``sql/``.
See ``definitions``.
"""
