"""Structured Streaming jobs over the feeds and the landing drops."""
