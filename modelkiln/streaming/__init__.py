"""Structured Streaming jobs that keep tables correct despite late and duplicate rows."""
