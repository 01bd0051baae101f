"""Continuous versions of the warehouse jobs on Structured Streaming."""
