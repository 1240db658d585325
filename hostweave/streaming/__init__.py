"""Structured Streaming jobs for live flows and incoming sensor files."""
