"""Batch jobs and queries over a directory of tables.

A query is a function that takes (spark, data_dir) and returns a DataFrame. Queries that need to
write data use a scratch directory, via a job that takes its paths as arguments.

Each NAME_SQL constant is the reference implementation of the query NAME in DuckDB SQL, written for
clarity rather than performance. The tests check each query's result against it.
"""
