"""Structured Streaming jobs, their inbox sources, and archive replay."""
