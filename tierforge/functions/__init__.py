"""Column expressions composed of built-in Spark functions. Invalid values never raise an error."""
