"""Data quality checks for the feed and master data. Issues are reported, never raised as exceptions."""
