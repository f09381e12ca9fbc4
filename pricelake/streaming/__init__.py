"""Structured Streaming jobs: landing drop-folder files and handling price requests."""
