"""Structured Streaming jobs: the live tables, idle expiry and replays."""
