"""Readers and writers for the event lake, city directory, marts and scratch tables."""
