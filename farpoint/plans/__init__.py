"""farpoint.plans."""
