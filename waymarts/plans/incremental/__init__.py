"""Incremental updates that apply deliveries to stored tables without a full rebuild."""
