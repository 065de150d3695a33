"""Restartable Structured Streaming jobs and the live views they maintain."""
