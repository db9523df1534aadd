"""Named queries: each takes a SparkSession and an input data directory, and returns a DataFrame.

Queries that run a job give it a new store in the shared directory and return the job's output.
Queries that can be expressed in SQL have a DuckDB statement of the same name alongside them.
"""
