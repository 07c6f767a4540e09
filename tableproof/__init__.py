"""Data generation, fault injection, profiling and validation with Apache Spark.

The package is layered; each layer depends only on those listed before it.

* ``functions``: scalar helpers that build Spark SQL expressions.
* ``sources``: data sources and table storage.
* ``operators``: transformations of arbitrary DataFrames.
* ``jobs`` and ``streaming``: batch and streaming jobs that read and write a namespace's tables.
* ``plans``: predefined pipelines over a directory containing the shop dataset.
* ``llm``: optional operators that prepare text for training language models.
"""

__version__ = "0.2.0"
