"""Structured Streaming jobs: per-applicant rollups kept current as history rows arrive, and streaming scoring."""
