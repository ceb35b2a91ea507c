"""Reports on the aircraft observed in each snapshot."""
