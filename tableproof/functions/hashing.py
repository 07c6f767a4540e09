"""Hash expressions for fast comparison, deterministic sampling and cardinality estimation."""

from collections.abc import Iterable

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def row_hash(values: Iterable[str]) -> str:
    """Compute a 64-bit hash of the values, adding null flags because `xxhash64` skips nulls."""
    return f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in values)})"


def uniform(seed: int, *values: str) -> str:
    """Hash the seed and values to a uniform sample in [0, 1) that is stable across task retries."""
    hash_expr = f"xxhash64({seed}L, {', '.join(values)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"


def distinct_sketch(hash_expr: str) -> str:
    """Aggregate non-null hashes into a mergeable HyperLogLog sketch for distinct counting."""
    return f"hll_sketch_agg({hash_expr}, {_HLL_PRECISION_BITS})"
