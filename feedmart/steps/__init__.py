"""Previews of individual load steps, for tracing how a feed line was processed.

Each preview runs one step of a flow over the entire landed feed, using the flow's own code.
"""
