"""Activity, audience and geometry of the city zones."""
