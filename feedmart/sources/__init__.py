"""Readers and writers for the distributor's text files, table directories and the warehouse."""
