"""Predefined pipelines that run each operator on a directory with one `<table>.parquet` per table.

Each takes `(spark, sf_dir)` and returns a report covering a whole table. If the operator's output
is as large as the corpus, the report contains its sizes and checksums instead.
"""
