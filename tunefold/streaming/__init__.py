"""Structured Streaming jobs over landed chart rows and response pages."""
