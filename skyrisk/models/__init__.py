"""Models of risk, delay, weather and flight behaviour, trained with Spark ML.

Features are stateless column expressions with no fitted parameters. This prevents leakage from
held-out rows and lets a saved model score both batch and streaming DataFrames.
"""
