"""Pipeline definitions, config parsing and the pipeline runner."""
