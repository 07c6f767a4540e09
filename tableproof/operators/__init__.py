"""General-purpose DataFrame transformations.

Temporary columns that an operator adds to its input are prefixed with an underscore.
"""
