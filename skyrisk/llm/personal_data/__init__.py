"""Detect and redact personal data (PII) with bootstrapped patterns, without Python UDFs.

`mentions` extracts rule-based seed entities and other identifier-like candidates.
`bootstrap` learns from the seeds which contexts indicate PII. `spans` provides the operators.
"""
