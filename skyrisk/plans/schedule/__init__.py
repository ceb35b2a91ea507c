"""Flight plan reports: preflight weather risk and reconciliation with actual tracks."""
