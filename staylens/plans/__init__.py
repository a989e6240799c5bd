"""Predefined queries over a dataset directory (see ``sources.schemas.TABLE_SCHEMAS``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job or a stream
use a new directory under ``spark.checkpoint.dir``, run it to completion, and return its output.

Each module has a ``<module>_sql`` counterpart with reference implementations in DuckDB SQL, written
for clarity rather than scale. The tests compare the results of the two.
"""
