"""farpoint.streaming."""
