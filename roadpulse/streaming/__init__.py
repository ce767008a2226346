"""Structured Streaming jobs: speed layer, live scoring, dashboard, online state."""
