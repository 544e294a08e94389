"""Structured Streaming jobs that keep the clean and derived tables current."""
