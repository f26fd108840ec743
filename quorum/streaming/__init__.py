"""Structured Streaming versions of the silver, party-line and landing jobs."""
