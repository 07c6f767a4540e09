"""Prepare text for language model training: extract, filter, deduplicate and tokenize.

Nothing else in the library depends on this package. Its operators share these conventions:

* Document operators preserve all input rows and columns and append their output columns. An
  input column with the same name as an output column is overwritten; no other name is reserved.
* Null text is treated as an empty string. Texts are always processed in full.
* The input may be evaluated more than once, so it must be deterministic.
* Per-task memory usage is bounded by a parameter or by the longest single text.

`plans` applies each operator to a folder of tables.
"""
