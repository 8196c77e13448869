"""Complete jobs over a folder of retail tables.

Each job takes ``(spark, source)``, where ``source`` is the folder holding the
tables, and returns a lazy DataFrame (guards and quantile bounds run their
small aggregates while the plan is built)."""
