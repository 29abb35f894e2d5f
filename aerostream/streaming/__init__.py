"""Structured Streaming jobs: progress, state, changelogs and restart safety."""
