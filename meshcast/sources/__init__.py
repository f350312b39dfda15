"""Readers and writers: stored tables, GeoJSON, JSON records and the lake."""
