"""Predefined queries that run the jobs on a directory of the standard input tables.

Each query takes a SparkSession and that directory. It leaves the inputs unchanged, writes only to
a scratch workspace, and returns the job's result as a DataFrame. Where equivalent DuckDB SQL
exists, it is defined as a constant next to the query, and the tests compare the two results.
"""
