"""Incrementally update warehouse tables with Structured Streaming as feed lines arrive."""
