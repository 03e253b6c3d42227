"""Parse and validate exported JSON Lines that may be malformed.

Both parsers take ``(line_id, line)`` rows and add the parsed fields and a ``good`` validity flag.
Only invalid lines keep their raw text. Their fields should be ignored, even if partly parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework import schemas
from passagework.functions import strict_json as json
from passagework.functions.vectors import is_valid_vector
from passagework.operators.records import INDEX_COLUMNS
from passagework.operators.skew import top_n_per_key

_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_NAIVE_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

# Expected JSON type of each optional snapshot field.
_OPTIONAL_SNAPSHOT_FIELDS = {
    "$.chunk": json.STRING,
    "$.metadata": json.OBJECT,
    "$.metadata.source": json.STRING,
    "$.metadata.chunk_index": json.INTEGER,
    "$.metadata.title": json.STRING,
    "$.metadata.chunk_size": json.INTEGER,
}


def parse_snapshot_lines(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse snapshot records. A valid line has an id, a valid vector and no type mismatches."""
    raw_timestamp = _get_variant_field("$.processed_at", "string")
    with_seconds = F.regexp_replace(raw_timestamp, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    fields = {
        "id": _get_variant_field("$.id", "string"),
        "processed_at": F.when(
            with_seconds.rlike(_ZONED_TIMESTAMP_PATTERN),
            with_seconds.try_cast("timestamp"),
        ),
        "chunk": _get_variant_field("$.chunk", "string"),
        "metadata": _get_variant_field("$.metadata", schemas.METADATA),
        "embeddings": _get_variant_field("$.embeddings", "array<double>").cast(
            "array<float>"
        ),
    }
    is_valid = (
        json.holds("value", "$.id", json.STRING)
        & json.holds("value", "$.embeddings", json.NUMBER_ARRAY)
        & is_valid_vector("embeddings", dimension)
        & (raw_timestamp.isNull() | F.col("processed_at").isNotNull())
    )
    for path, json_type in _OPTIONAL_SNAPSHOT_FIELDS.items():
        is_valid &= json.has_type_or_null("value", path, json_type)
        if json_type == json.INTEGER:
            is_valid &= _get_variant_field(path, "bigint").eqNullSafe(
                _get_variant_field(path, "int")
            )
    return _parse_json_lines(lines, fields, is_valid)


def get_latest_snapshot_entries(parsed_lines: DataFrame) -> DataFrame:
    """Return each id's latest valid line as an index entry; the highest ``line_id`` wins ties."""
    order = [F.desc_nulls_last("processed_at"), F.desc("line_id")]
    return top_n_per_key(parsed_lines.filter("good"), ["id"], order, 1).select(
        INDEX_COLUMNS
    )


def parse_answer_lines(lines: DataFrame) -> DataFrame:
    """Parse answers. A valid line has a query, a valid UTC time and a well-typed results array."""
    raw_timestamp = _get_variant_field("$.processed_at", "string")
    utc_timestamp = F.concat(raw_timestamp, F.lit("Z")).try_cast("timestamp")
    fields = {
        "processed_at": F.when(
            raw_timestamp.rlike(_NAIVE_TIMESTAMP_PATTERN), utc_timestamp
        ),
        "query": _get_variant_field("$.query", "string"),
        "results": _get_variant_field("$.results", schemas.RESULTS),
    }

    def is_valid_result(result: Column) -> Column:
        return (
            json.holds(result, "$", json.OBJECT)
            & json.has_type_or_null(result, "$.text", json.STRING)
            & json.has_type_or_null(result, "$.similarity", json.NUMBER)
        )

    is_valid = (
        F.col("processed_at").isNotNull()
        & json.holds("value", "$.query", json.STRING)
        & F.col("results").isNotNull()
        & F.forall(_get_variant_field("$.results", "array<variant>"), is_valid_result)
    )
    return _parse_json_lines(lines, fields, is_valid)


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` and parsed fields of the valid lines."""
    return parsed_lines.filter("good").drop("line", "good")


def damaged_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` and raw text of the invalid lines."""
    return parsed_lines.filter(~F.col("good")).select("line_id", "line")


def _get_variant_field(path: str, data_type: str) -> Column:
    return F.try_variant_get("value", path, data_type)


def _parse_json_lines(
    lines: DataFrame, fields: dict[str, Column], is_valid: Column
) -> DataFrame:
    # Spark inlines a column's expression into every filter that uses it, but not a generator's.
    # Single-row generators ensure that each line is parsed once and each field converted once.
    value = F.explode(F.array(json.parse_strict("line"))).alias("value")
    typed_fields = F.inline(
        F.array(F.struct(*(field.alias(name) for name, field in fields.items())))
    )
    parsed_lines = (
        lines.select("line_id", "line", value)
        .select("*", typed_fields)
        .withColumn("good", is_valid)
    )
    return parsed_lines.withColumn("line", F.when(~F.col("good"), F.col("line"))).drop(
        "value"
    )
