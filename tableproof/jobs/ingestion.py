"""Ingest a raw feed into a typed table and quarantine rejected lines."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableproof.errors import VerificationError
from tableproof.functions.expressions import quoted
from tableproof.jobs.quarantine import quarantine_name
from tableproof.operators.feeds import parse_lines
from tableproof.operators.frames import cached
from tableproof.sources.namespace import Namespace


def ingest_feed(
    namespace: Namespace,
    table: str,
    feed_df: DataFrame,
    line_col: str,
    schema: StructType,
) -> DataFrame:
    """Parse the full feed into `table` and return the parse result for each line.

    Rejected lines go to the quarantine table with their raw text and reject reason. Both tables
    are overwritten, so reruns are idempotent. Their combined row count must match the input.
    """
    parsed_df = parse_lines(feed_df, line_col, schema)
    quarantine_table = quarantine_name(table)
    metadata_cols = [name for name in feed_df.columns if name != line_col]
    with cached(parsed_df):
        valid_df = parsed_df.filter("reject_reason IS NULL").drop(
            line_col, "reject_reason"
        )
        accepted_df = namespace.replace_keeping(table, valid_df, metadata_cols)
        namespace.replace(
            quarantine_table,
            parsed_df.filter("reject_reason IS NOT NULL").drop(*schema.names),
        )
    result_df = accepted_df.unionByName(
        namespace.read(quarantine_table), allowMissingColumns=True
    )
    if (output_count := result_df.count()) != (input_count := feed_df.count()):
        raise VerificationError(
            f"{input_count} lines were read but {output_count} were stored"
        )
    return result_df.select(*map(quoted, parsed_df.columns))
