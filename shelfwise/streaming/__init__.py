"""Structured Streaming jobs: running demand, latest stock and continuous order landing."""
