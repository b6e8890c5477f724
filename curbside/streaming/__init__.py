"""Structured Streaming jobs: live metrics, record relay, folder tails, archives and keyed state."""
