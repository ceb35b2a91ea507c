"""Analyses of the delay risk published to the enriched topic."""
