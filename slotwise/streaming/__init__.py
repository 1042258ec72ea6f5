"""Structured Streaming jobs that keep the record and summary tables current."""
