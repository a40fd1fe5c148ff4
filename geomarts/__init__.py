"""Spark jobs and operators for the geotagged events of a social network."""

__version__ = "0.1.0"
