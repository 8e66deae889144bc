"""telemetra: keyed sensor telemetry on Spark DataFrames, Spark SQL and Structured Streaming.

The library parses and routes readings, counts words, keeps rolling per-key
aggregates, computes tumbling, sliding, session and count windows with
watermarks and late-data handling, raises stateful alerts and writes results
to text files, partitioned tables, topics, key-value stores and SQL tables.

Every operator is a function from DataFrame to DataFrame; ``plans`` binds
them to the input tables as named jobs.
"""

__all__ = ["session"]
