"""Detect duplicate accounts by exact and fuzzy matching of email addresses."""

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.functions.text import lower_ascii
from tableproof.operators.components import connected_components
from tableproof.operators.joins import lookup_join, filter_duplicate_candidates
from tableproof.sources.scratch import materialize

# Shorter local parts produce too many false matches at edit distance 1; longer ones are invalid.
MIN_NAME_LENGTH = 6
MAX_NAME_LENGTH = 64


def cluster_by_email(accounts: DataFrame, key: str, email: str) -> DataFrame:
    """Return `cluster_id` (the cluster's minimum key) and `cluster_size` for each matched account.

    Addresses match if they have the same domain and their local parts are within Levenshtein
    distance 1, ignoring leading and trailing spaces and ASCII case. Clustering is transitive.

    Avoids pairwise comparison by linking each group of mutual matches to one representative. Even
    a placeholder address shared by a third of the accounts adds only one edge per account.
    """
    account_emails_df = (
        accounts.select(
            *alias_columns(
                id=quoted(key), address=lower_ascii(f"trim({quoted(email)})")
            )
        )
        .filter(
            "id IS NOT NULL AND length(address) - length(replace(address, '@')) = 1"
        )
        .filter(
            f"instr(address, '@') - 1 BETWEEN {MIN_NAME_LENGTH} AND {MAX_NAME_LENGTH}"
        )
    )
    addresses_df = materialize(
        account_emails_df.groupBy("address").agg(
            *alias_columns(first_id="min(id)", is_shared="min(id) < max(id)")
        )
    )
    exact_matches_df = lookup_join(
        account_emails_df, addresses_df.filter("is_shared"), "address", "inner"
    )
    edges_df = exact_matches_df.select("id", "first_id").union(
        _link_near_duplicates(addresses_df)
    )
    return connected_components(edges_df).toDF(key, "cluster_id", "cluster_size")


def _link_near_duplicates(addresses_df: DataFrame) -> DataFrame:
    """Link addresses at edit distance 1 using their single-character deletion variants (stems).

    Two addresses differ by a substitution if deleting the same position yields the same stem,
    and by an insertion if one is itself a stem of the other (position 0 deletes nothing). The
    addresses are distinct, so each stem has at most one address per position and character.
    """
    stem_expr = "concat(left(address, position - 1), substring(address, position + 1))"
    stems_df = _candidate_edit_positions(addresses_df).selectExpr(
        "first_id", "position", f"{stem_expr} AS stem"
    )
    insertion_match = "min(if(position = 0, first_id, NULL)) OVER (PARTITION BY stem)"
    substitution_match = "min(first_id) OVER (PARTITION BY stem, position)"
    return stems_df.selectExpr(
        "first_id", f"coalesce({insertion_match}, {substitution_match}) AS partner"
    )


def _candidate_edit_positions(addresses_df: DataFrame) -> DataFrame:
    """Return one row per address and `position` at which it could differ from another address.

    A single edit leaves one half of the longer local part unchanged, so that half serves as a
    blocking key. Positions in one half are candidates only if another address, of equal length or
    one character shorter, shares the other half. Most addresses share neither half.
    """

    def build_blocking_structs(longer_length: str, is_longer: bool) -> list[str]:
        midpoint = f"int(({longer_length}) div 2)"
        edit_range_by_intact_half = {
            f"left(name, {midpoint})": (f"{midpoint} + 1", longer_length),
            f"right(name, {longer_length} - {midpoint})": ("1", midpoint),
        }
        return [
            named_struct(
                longer_length=longer_length,
                side=str(side),
                half=half,
                first=first if is_longer else "0",
                last=last if is_longer else "0",
            )
            for side, (half, (first, last)) in enumerate(
                edit_range_by_intact_half.items()
            )
        ]

    blocking_structs = build_blocking_structs(
        "length(name)", is_longer=True
    ) + build_blocking_structs("length(name) + 1", is_longer=False)
    address_parts = alias_columns(
        name="substring_index(address, '@', 1)",
        domain="substring_index(address, '@', -1)",
    )
    blocking_keys_df = addresses_df.select("*", *address_parts).selectExpr(
        "*", explode_structs(blocking_structs)
    )
    candidates_df = filter_duplicate_candidates(
        blocking_keys_df, ["domain", "longer_length", "side", "half"]
    )
    return candidates_df.selectExpr(
        "first_id", "address", "explode(sequence(first, last)) AS position"
    )
