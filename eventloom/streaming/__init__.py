"""Structured Streaming: one continuous query per lane and version."""
