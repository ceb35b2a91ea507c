"""Readers and writers for input tables, API responses, topics, archives and job outputs."""
