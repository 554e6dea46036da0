"""Structured Streaming jobs: de-duplicated change feed, shipping per micro-batch, restore monitor."""
