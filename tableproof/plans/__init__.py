"""Predefined pipelines (plans) that run on a directory of retail tables.

Each plan takes `(spark, sf_dir)`, where `sf_dir` is the source directory, and returns a
DataFrame. Plans that write tables use a new namespace in the cluster's shared directory.

If a plan's result can be expressed in SQL, a `.sql` file with the same name sits next to it.
These reference queries are written in the simplest possible DuckDB SQL, and the tests compare
each plan's output against them.
"""
