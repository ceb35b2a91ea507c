"""Metrics and lists for the live dashboard, computed from the enriched topic."""
