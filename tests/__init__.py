"""Tests for the geomarts library."""
