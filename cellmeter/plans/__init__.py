"""Predefined queries over a directory of exported tables: ``query(spark, data_dir) -> DataFrame``.

The input directory is never modified. Queries that run a job use scratch tables in the shared
checkpoint directory and return the job's output from there. Those tables persist until the
application ends.

Most queries have a matching ``*_SQL`` constant: a reference implementation in plain DuckDB SQL,
not optimized for scale, that the tests compare the query's results against.
"""
