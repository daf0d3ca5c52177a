"""Structured Streaming jobs: file-drop ingest and running popularity counts."""
