"""Structured Streaming jobs: loads on arrival, quarantine, live status counts."""
