"""Trial loads: run flows on an isolated branch of the source tables and return their output.

Each job takes a directory of tables or a warehouse, creates a new warehouse from it in the shared directory,
and loads the landed feed there. The source is never modified, so jobs can safely preview a load.
"""
