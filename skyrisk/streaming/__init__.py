"""Structured Streaming jobs.

Each job is a class that stores its outputs and checkpoints in one directory, so restarting it on
the same directory resumes it. A named query taking `(spark, data_dir)` runs it over a stored topic.
"""
