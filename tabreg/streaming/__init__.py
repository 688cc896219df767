"""Structured Streaming jobs over the flight-status feed."""
