"""farpoint.functions."""
