"""Reports on airport weather, movements and routes."""
