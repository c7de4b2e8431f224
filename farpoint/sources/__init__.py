"""farpoint.sources."""
