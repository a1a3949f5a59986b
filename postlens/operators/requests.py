"""Parse and validate the JSON drafts submitted for scoring."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    nullif,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from postlens.frames import alias_columns, require_columns
from postlens.functions.posts import peak_hour_flag, weekend_flag
from postlens.schema import POST_COLUMN_TYPES

REQUEST_KEY = "request_id"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, payload string"

# A draft has ten fields: two strings, and eight integers with inclusive (min, max) bounds.
TEXT_FIELDS = ("platform", "post_type")
INTEGER_FIELDS = {
    "post_hour": (0, 23),
    "post_weekday": (1, 7),
    "has_media": (0, 1),
    "is_video": (0, 1),
    "is_paid": (0, 1),
    "caption_length": (0, 2**63 - 1),
    "hashtag_count": (0, 2**63 - 1),
    "follower_count": (0, 2**63 - 1),
}
DRAFT_FIELDS = (*TEXT_FIELDS, *INTEGER_FIELDS)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate(requests: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``errors``, the ten draft fields and the two timing flags. Invalid fields are set to null.

    ``errors`` lists the invalid fields, or is "payload" if the payload is not exactly one JSON object.
    """
    require_columns(requests, ["payload"], "request table")
    validated_df = _with_parsed_draft(requests).withColumns(_validate_fields())
    invalid_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in DRAFT_FIELDS)
    )
    errors = when(col("_draft").isNull(), "payload").otherwise(
        nullif(invalid_fields, lit(""))
    )
    return validated_df.withColumn("errors", errors).select(
        *requests.columns,
        col("errors").isNull().alias("is_valid"),
        "errors",
        *DRAFT_FIELDS,
        *alias_columns(timing_flags()),
    )


def validate_and_deduplicate(requests: DataFrame) -> DataFrame:
    """Run ``validate`` and deduplicate by request key. Deduplication is stateful on a stream.

    The payload is kept only for invalid requests, to reduce shuffle size.
    """
    validated_df = validate(requests).withColumn(
        "payload", when(~col("is_valid"), col("payload"))
    )
    return validated_df.dropDuplicates([REQUEST_KEY])


def select_valid_drafts(validated_df: DataFrame) -> DataFrame:
    """Select the request key and the ten draft fields of valid requests."""
    return validated_df.filter("is_valid").select(REQUEST_KEY, *DRAFT_FIELDS)


def select_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Select invalid requests with their original columns and validation errors."""
    return validated_df.filter(~col("is_valid")).drop(
        "is_valid", *DRAFT_FIELDS, *timing_flags()
    )


def timing_flags() -> dict[str, Column]:
    """Return the weekend and peak-hour flag expressions. Each is null when its source field is null."""
    weekday = col("post_weekday")
    hour = col("post_hour")
    return {
        "is_weekend": when(weekday.isNotNull(), weekend_flag(weekday)),
        "is_peak_hour": when(hour.isNotNull(), peak_hour_flag(hour)),
    }


def _with_parsed_draft(requests: DataFrame) -> DataFrame:
    """Parse the payload into ``_draft``, or null if it is not exactly one JSON object. Mistyped integers become null."""
    # A string field would accept any JSON value, so text fields are parsed as variants, which preserve the type.
    fields = [
        *(f"{name}: variant" for name in TEXT_FIELDS),
        *(f"{name}: bigint" for name in INTEGER_FIELDS),
    ]
    # Wrapping the parse in explode stops the optimiser from inlining it into every downstream filter on a field.
    parsed_df = requests.withColumn(
        "_parsed", explode(array(_parse_with_sentinels(col("payload"), fields)))
    )
    # Type mismatches and malformed JSON both mark a record as corrupt. Reparsing without fields distinguishes them.
    is_parsed = _is_fully_parsed(col("_parsed"))
    reparsed_df = parsed_df.withColumn(
        "_reparsed", _parse_with_sentinels(when(~is_parsed, col("payload")), [])
    )
    is_object = is_parsed | _is_fully_parsed(col("_reparsed"))
    return reparsed_df.withColumn("_draft", when(is_object, get("_parsed.items", 1)))


def _parse_with_sentinels(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the payload inside a JSON array, between two sentinel objects that hold the payload's hash.

    Spark's parser ignores trailing content after the first value. Both sentinels stay intact only if there is none.
    """
    schema = (
        f"items array<struct<{', '.join([*fields, '_seal: string'])}>>, broken string"
    )
    sentinel = concat(lit('{"_seal":"'), _payload_sentinel(), lit('"}'))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _is_fully_parsed(parsed: Column) -> Column:
    sentinels = parsed["items"]["_seal"]
    has_sentinels = (
        (size(sentinels) == 3)
        & (get(sentinels, 0) == _payload_sentinel())
        & (get(sentinels, 2) == _payload_sentinel())
    )
    return parsed["broken"].isNull() & has_sentinels


def _payload_sentinel() -> Column:
    return xxhash64("payload").cast("string")


@cache
def _validate_fields() -> dict[str, Column]:
    return {name: _validate_field(name, col("_draft")[name]) for name in DRAFT_FIELDS}


def _validate_field(name: str, value: Column) -> Column:
    if name in TEXT_FIELDS:
        return when(
            schema_of_variant(value) == "STRING", nullif(value.cast("string"), lit(""))
        )
    return when(value.between(*INTEGER_FIELDS[name]), value).cast(
        POST_COLUMN_TYPES[name]
    )
