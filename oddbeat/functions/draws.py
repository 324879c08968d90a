"""Spark SQL expressions for deterministic random sampling.

Random values are hashes of the row id, so they are independent of row order, partitioning and task
retries. For a given seed, the hash is a bijection on 64-bit integers: distinct integer ids never
collide.
"""

from oddbeat.functions.sql_text import identifier, string

HASH_RANGE = (-(2**63), 2**63 - 1)


def seeded_hash(purpose: str, seed: int, *id_cols: str) -> str:
    """Return SQL for a uniform 64-bit hash that is independent across purposes and seeds."""
    return f"xxhash64({', '.join([string(f'{purpose}:{seed}'), *map(identifier, id_cols)])})"


def hash_to_fraction(hash_expr: str) -> str:
    """Return SQL that scales a hash to the range [0, 1], preserving order."""
    return f"({hash_expr} / pow(2, 64) + 0.5D)"


def oversampled_size(target_size: str) -> str:
    """Return SQL for an expected sample size such that P(size < ``target_size``) < 1e-21."""
    return f"({target_size} + 10 * sqrt({target_size}) + 50)"
