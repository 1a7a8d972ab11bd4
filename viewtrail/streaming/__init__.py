"""Structured Streaming jobs over the channel topic, landed responses and new snapshots."""
