"""Structured Streaming jobs for the live feed and CSV deliveries."""
