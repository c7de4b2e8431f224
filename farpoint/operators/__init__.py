"""farpoint.operators."""
