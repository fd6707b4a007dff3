"""Flows that update the warehouse, and the loads that orchestrate them."""
