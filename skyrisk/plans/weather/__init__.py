"""Reports on weather observations and the conditions encountered by flights."""
