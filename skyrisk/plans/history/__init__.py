"""Persistent history tables maintained by incremental loads."""
