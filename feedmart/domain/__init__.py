"""Business rules implemented as DataFrame transformations. Nothing in this package modifies the warehouse."""
