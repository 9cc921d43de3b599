"""Structured Streaming versions of the session facts and of four reports."""
