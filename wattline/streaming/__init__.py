"""Structured Streaming jobs: landing the feed, streaming hourly means, streaming refresh."""
