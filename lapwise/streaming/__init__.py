"""Structured Streaming jobs over the received lap feed."""
