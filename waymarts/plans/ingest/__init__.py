"""Loading, cleaning, geocoding and auditing the raw log."""
