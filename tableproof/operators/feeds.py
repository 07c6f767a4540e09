"""Parse raw lines of unquoted, comma-separated fields and infer their types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tableproof.functions.expressions import any_of, first_match, alias_columns, quoted
from tableproof.functions.text import matches_whole

# Valid field formats. Spark's casts alone would also accept signs, dates without a time, year
# zero and more, so they are only relied on to reject invalid calendar dates such as 30 February.
_ID_PATTERN = "[0-9]{1,18}"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

# Patterns used for type inference.
_TYPE_PATTERNS = {
    "integer": "-?[0-9]{1,18}",
    "decimal": r"-?[0-9]{1,18}\.[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_lines(feed_df: DataFrame, line_column: str, schema: StructType) -> DataFrame:
    """Append each line's typed fields, or nulls and the first applicable `reject_reason`.

    Schema fields must be IDs (bigint), timestamps (timestamp_ntz) or strings. Fields are trimmed
    and empty fields become null. The reject reasons, in order, are `field_count`, `bad_id`,
    `bad_time`, and `missing_required` for a null in a non-nullable field.
    """
    raw_columns = {field.name: f"_text_{index}" for index, field in enumerate(schema)}
    extract_exprs = {
        raw_column: f"nullif(trim(get(_fields, {index})), '')"
        for index, raw_column in enumerate(raw_columns.values())
    }
    parse_exprs = {
        f"_value{raw_columns[field.name]}": _parse_field(raw_columns[field.name], field)
        for field in schema
    }

    def has_parse_error(data_type: type) -> str:
        matching_columns = [
            raw_columns[field.name]
            for field in schema
            if isinstance(field.dataType, data_type)
        ]
        return any_of(
            f"{raw_column} IS NOT NULL AND _value{raw_column} IS NULL"
            for raw_column in matching_columns
        )

    reject_reason = first_match(
        {
            "field_count": f"_fields IS NULL OR size(_fields) <> {len(schema)}",
            "bad_id": has_parse_error(LongType),
            "bad_time": has_parse_error(TimestampNTZType),
            "missing_required": any_of(
                f"{raw_columns[field.name]} IS NULL"
                for field in schema
                if not field.nullable
            ),
        }
    )
    output_exprs = {
        name: f"if(_reason IS NULL, _value{raw_column}, NULL)"
        for name, raw_column in raw_columns.items()
    }
    return (
        feed_df.select(
            "*", *alias_columns(_fields=f"split({quoted(line_column)}, ',')")
        )
        .select("*", *alias_columns(**extract_exprs))
        .select("*", *alias_columns(**parse_exprs))
        .select("*", *alias_columns(_reason=reject_reason))
        .select(
            *map(quoted, feed_df.columns),
            *alias_columns(**output_exprs, reject_reason="_reason"),
        )
    )


def infer_field_types(
    feed_df: DataFrame,
    line_column: str,
    field_count: int,
    by: Sequence[str],
    min_percent: int = 90,
) -> DataFrame:
    """Return counts by detected type and the `inferred_type` for each group and `field_position`.

    A type is inferred if at least `min_percent` of the non-empty fields match its pattern, with
    string as the fallback. Lines that do not have exactly `field_count` fields are ignored.
    """
    type_conditions = {
        type_name: matches_whole("text", pattern)
        for type_name, pattern in _TYPE_PATTERNS.items()
    }
    detected_type = first_match(
        {"empty": "text = ''", **type_conditions}, otherwise="other"
    )
    count_exprs = {
        f"{type_name}_count": f"count_if(form = '{type_name}')"
        for type_name in ["empty", *type_conditions, "other"]
    }
    non_empty_count = " + ".join(name for name in count_exprs if name != "empty_count")
    threshold_conditions = {
        type_name: f"{type_name}_count > 0 AND 100 * {type_name}_count >= {min_percent} * ({non_empty_count})"
        for type_name in type_conditions
    }
    group_columns = [quoted(name) for name in by]
    return (
        feed_df.selectExpr(
            *group_columns, f"split({quoted(line_column)}, ',') AS _fields"
        )
        .filter(f"size(_fields) = {field_count}")
        .selectExpr(*group_columns, "posexplode(_fields) AS (_index, _field)")
        .selectExpr(
            *group_columns, "_index + 1 AS field_position", "trim(_field) AS text"
        )
        .selectExpr(*group_columns, "field_position", f"{detected_type} AS form")
        .groupBy(*group_columns, "field_position")
        .agg(*alias_columns(**count_exprs))
        .select(
            "*",
            *alias_columns(
                inferred_type=first_match(threshold_conditions, otherwise="string")
            ),
        )
    )


def _parse_field(raw_column: str, field: StructField) -> str:
    """Return a SQL expression that parses `raw_column` as the field's type, or null if invalid."""
    match field.dataType:
        case LongType():
            return f"if({matches_whole(raw_column, _ID_PATTERN)}, try_cast({raw_column} AS BIGINT), NULL)"
        case TimestampNTZType():
            timestamp_expr = f"try_cast({raw_column} AS TIMESTAMP_NTZ)"
            return f"if({matches_whole(raw_column, _TIMESTAMP_PATTERN)}, {timestamp_expr}, NULL)"
        case StringType():
            return raw_column
    raise ValueError(f"cannot parse {field.name} as {field.dataType.simpleString()}")
