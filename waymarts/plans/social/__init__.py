"""Contacts, channels and friend suggestions."""
