"""Data sources: landing files in several formats, and database tables."""
