"""Structured Streaming jobs over the live feed and the message bus."""
