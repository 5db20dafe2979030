"""Job definitions. Each job takes `(spark, data_dir, settings)`, reads its input tables and returns a DataFrame.

The `.sql` files alongside each area's jobs contain the equivalent DuckDB queries.
"""
