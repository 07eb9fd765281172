"""User location and mobility analytics."""
