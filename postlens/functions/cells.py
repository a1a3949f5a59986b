"""Parse string cells from exports into nulls, numbers and timestamps without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, length, lit, substring, trim, when

# Missing-value tokens written by spreadsheets and DataFrame libraries. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validate the format first, since Spark's casts alone would accept "5f", "inf" and "2025-1-2".
NUMBER_CHARACTERS = "0123456789.+-eE "
TIME_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)? *\z"
)

# A double represents every integer below this magnitude exactly.
NUMBER_LIMIT = 1e15


def is_missing(cell: Column) -> Column:
    """Return true if the cell is null, an empty string or a missing-value token."""
    return coalesce(cell, lit("")).isin(*MISSING_TOKENS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing values with null, leaving other values unchanged."""
    return when(~is_missing(cell), cell)


def parse_number(cell: Column) -> Column:
    """Parse the cell as a double, returning null if it is missing, malformed or too large to be a count."""
    number = cell.try_cast("double")
    has_only_numeric_chars = btrim(cell, lit(NUMBER_CHARACTERS)) == ""
    return when(has_only_numeric_chars & (F.abs(number) < NUMBER_LIMIT), number)


def coerce_int(number: Column, default: int = 0, dtype: str = "bigint") -> Column:
    """Truncate a parsed number toward zero, returning ``default`` if it is null or overflows ``dtype``."""
    return coalesce(number.try_cast(dtype), lit(default))


def parse_time(cell: Column) -> Column:
    """Parse an ISO date or timestamp as a UTC ``timestamp_ntz`` with second precision, or null if malformed.

    Each cell is parsed independently. Values without an offset are treated as UTC regardless of the session time zone.
    """
    trimmed = trim(cell)
    local_time = substring(trimmed, 1, 19).try_cast("timestamp_ntz")
    has_offset = (length(trimmed) > 19) & substring(trimmed, -6, 1).isin("+", "-")
    offset = substring(trimmed, -6, 6).try_cast("interval hour to minute")
    return when(
        cell.rlike(TIME_PATTERN),
        when(has_offset, local_time - offset).otherwise(local_time),
    )
