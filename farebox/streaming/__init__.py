"""Structured Streaming jobs over arriving monthly files, with sinks that are
idempotent per micro-batch so restarts neither repeat nor lose rows."""
