"""Parse a table of CSV export files using each file's own header, skipping invalid files entirely.

Spark's CSV source cannot do this: it applies one column order to all files in a scan, silently repairs unclosed
quotes and invalid bytes, and validates records rather than files. Instead, files are read as bytes and parsed with
three regular expressions. This takes one scan in the JVM with no shuffle, with files distributed across the cluster.

The input has ``source_name``, ``file_name`` and ``file_bytes``. A file may be split into chunks, one per row, each with
the header and some records. An optional ``fault`` column holds a chunk's read error. Other columns identify the file.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    get,
    lit,
    min_by,
    posexplode_outer,
    printf,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from postlens.errors import MissingInputError
from postlens.frames import constant
from postlens.functions.cells import null_if_missing
from postlens.operators.lookups import broadcast_if_small
from postlens.sources.csv_grammar import (
    QUOTED_CONTENT_PATTERN,
    field_pattern,
    line_pattern,
    lines_pattern,
)
from postlens.sources.layouts import LAYOUTS, SOURCES, Field, Layout
from postlens.storage import materialise, new_scratch_path, write_table

READ = "read"
IGNORED = "ignored"
MALFORMED = "malformed"
MISSING_COLUMN = "missing_column"
UNREADABLE = "unreadable"
OVERSIZED_RECORD = "oversized_record"

# In order of precedence: a file takes the first status that any of its chunks has.
_STATUSES = (IGNORED, UNREADABLE, MALFORMED, OVERSIZED_RECORD, MISSING_COLUMN, READ)
_STRING_ARRAY_TYPE = "array<string>"
_VALIDATION_COLUMNS = ("status", "n_records", "missing_columns")


@dataclass(frozen=True)
class StagedExports:
    """The per-file validation report and the records of valid files, keyed by source."""

    report: DataFrame
    records: dict[str, DataFrame]


def file_report(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``status``, ``n_records`` and ``missing_columns``. Statuses in order of precedence:

    - "ignored": an unknown source, a subfolder, or a name without the source's suffix.
    - "unreadable": the file no longer exists or permission is denied.
    - "malformed": no header, invalid bytes, an unclosed quote, or a record with more fields than the header.
    - "oversized_record": a record or an unclosed quoted field is too large for a task to buffer.
    - "missing_column": a required column is missing from the header.
    - "read": the file is valid. Short records, blank lines and extra or reordered columns are allowed.
    """
    return _aggregate_file_status(
        _validate_files(files), _get_file_key_columns(files)
    ).drop("n_parsed")


def read_records(files: DataFrame, source: str) -> DataFrame:
    """Parse the valid files of ``source`` into named string columns, alongside the file key columns.

    Values are unquoted but otherwise unchanged. Missing values and fields absent from a short record are null.
    """
    return stage_exports(
        files.filter(col("source_name") == source), with_free_text=True
    ).records[source]


def read_validated_records(
    files: DataFrame, source: str, output_path: str
) -> DataFrame:
    """Like ``read_records``, but first write a ``file_report`` to ``output_path`` and raise if no file is valid."""
    staged = stage_exports(files, with_free_text=True)
    require_usable_files(
        write_table(staged.report, output_path, "file_report"), [source]
    )
    return staged.records[source]


def stage_exports(
    files: DataFrame, with_free_text: bool = False, folder: str | None = None
) -> StagedExports:
    """Parse the files of all sources once into a staging table, by default in shared storage and without free text.

    An error may appear only in a file's last chunk, so records from its earlier chunks are removed with an anti join.
    """
    key_columns = _get_file_key_columns(files)
    record_no = col("record_no")
    folder = folder or new_scratch_path(files.sparkSession, "exports")
    staged = write_table(_explode_records(files, with_free_text), folder, "records")
    file_statuses = materialise(
        _aggregate_file_status(
            staged.filter(record_no.isNull() | (record_no == 0)), key_columns
        )
    )

    file_key = struct(*key_columns).alias("_file")
    rejected_files = file_statuses.filter(
        (col("status") != READ) & (col("n_parsed") > 0)
    ).select(file_key)
    valid_records = staged.filter(record_no.isNotNull())
    if not rejected_files.isEmpty():
        valid_records = valid_records.select("*", file_key).join(
            broadcast_if_small(rejected_files), "_file", "left_anti"
        )

    def select_records(source: str) -> DataFrame:
        fields = LAYOUTS[source].fields if with_free_text else LAYOUTS[source].used
        return valid_records.filter(col("source_name") == source).select(
            *key_columns, *_build_named_columns(fields)
        )

    return StagedExports(
        file_statuses.drop("n_parsed"),
        {source: select_records(source) for source in SOURCES},
    )


def is_export_file() -> Column:
    """Return whether a file is directly in a source's folder and has that source's suffix."""
    name = col("file_name")
    return coalesce(
        name.endswith(_lookup_source_setting(lambda layout: layout.suffix))
        & ~name.contains("/"),
        lit(False),
    )


def select_skipped_files(report: DataFrame) -> DataFrame:
    """Filter a file report to the skipped files and the reason for each."""
    return report.filter(col("status") != READ).drop("n_records")


def require_usable_files(report: DataFrame, sources: Sequence[str] = SOURCES) -> None:
    """Raise ``MissingInputError`` listing any of ``sources`` that have no valid file."""
    valid_sources = (
        report.filter(col("status") == READ).agg(collect_set("source_name")).first()[0]
    )
    missing_sources = [source for source in sources if source not in valid_sources]
    if missing_sources:
        raise MissingInputError(
            f"No usable export file for: {', '.join(missing_sources)}."
        )


def _get_file_key_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name not in ("file_bytes", "fault")]


def _aggregate_file_status(
    chunk_statuses: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Aggregate chunk statuses into one status per file. ``n_parsed`` counts the records in its valid chunks."""
    precedence = array_position(constant(_STATUSES, _STRING_ARRAY_TYPE), col("status"))
    worst_status = min_by(struct("status", "missing_columns"), precedence).alias(
        "worst"
    )
    files = chunk_statuses.groupBy(*key_columns).agg(
        worst_status, F.sum("n_records").alias("n_parsed")
    )
    n_records = (
        when(col("worst.status") == READ, col("n_parsed"))
        .otherwise(0)
        .alias("n_records")
    )
    return files.select(
        *key_columns, "worst.status", n_records, "worst.missing_columns", "n_parsed"
    )


def _lookup_source_setting(
    get_setting: Callable[[Layout], object], dtype: str = "string"
) -> Column:
    """Look up a layout setting by each file's source, returning null for an unknown source."""
    settings = {source: get_setting(layout) for source, layout in LAYOUTS.items()}
    return constant(settings, f"map<string, {dtype}>")[col("source_name")]


def _split_lines(text: Column) -> Column:
    return regexp_extract_all(
        text,
        _lookup_source_setting(lambda layout: rf"(?![\r\n]|\z){line_pattern(layout)}"),
        0,
    )


def _split_fields(line: Column) -> Column:
    separator = _lookup_source_setting(lambda layout: layout.separator)
    pattern = _lookup_source_setting(
        lambda layout: f"({field_pattern(layout)}){layout.separator}"
    )
    matched_fields = regexp_extract_all(concat(line, separator), pattern, 1)
    return when(line.contains('"'), matched_fields).otherwise(split(line, separator))


def _is_well_formed(text: Column, max_fields: Column) -> Column:
    """Return whether the entire text consists of CSV lines with at most ``max_fields`` fields."""
    template = _lookup_source_setting(
        lambda layout: rf"\A{lines_pattern(layout, '%d')}\z"
    )
    return regexp_like(concat(text, lit("\n")), printf(template, max_fields - 1))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({QUOTED_CONTENT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _decode(content: Column) -> Column:
    """Decode a file's bytes and strip the byte order mark, returning null if the bytes are invalid."""
    utf8_text = regexp_replace(
        try_validate_utf8(content.cast("string")), r"\A\uFEFF", ""
    )
    is_utf8 = _lookup_source_setting(lambda layout: layout.encoding) == "UTF-8"
    return when(is_utf8, utf8_text).otherwise(decode(content, "ISO-8859-1"))


def _validate_files(files: DataFrame) -> DataFrame:
    """Add each file's validation result, its ``_lines`` and its ``_header`` column names."""
    text = col("_text")
    header = col("_header")
    status = col("status")
    read_error = col("fault") if "fault" in files.columns else lit(None)
    missing_columns = array_except(
        _lookup_source_setting(
            lambda layout: [field.header for field in layout.required],
            _STRING_ARRAY_TYPE,
        ),
        header,
    )
    status_expr = (
        when(~is_export_file(), IGNORED)
        .when(read_error.isNotNull(), read_error)
        .when(header.isNull() | ~_is_well_formed(text, size(header)), MALFORMED)
        .when(size(missing_columns) > 0, MISSING_COLUMN)
        .otherwise(READ)
    )
    detail_columns = {
        "n_records": when(status == READ, size("_lines") - 1)
        .otherwise(0)
        .cast("bigint"),
        "missing_columns": when(
            status == MISSING_COLUMN, array_join(missing_columns, ",")
        ),
    }
    return (
        files.withColumn("_text", when(is_export_file(), _decode(col("file_bytes"))))
        .withColumn("_lines", _split_lines(text))
        .withColumn("_header", transform(_split_fields(get("_lines", 0)), _unquote))
        .withColumn("status", status_expr)
        .withColumns(detail_columns)
    )


def _explode_records(files: DataFrame, with_free_text: bool) -> DataFrame:
    """Explode files into one row per record, with ``record_no`` and the source's fields as ``cell_0``, ``cell_1``, etc."""
    file_columns = [*_get_file_key_columns(files), *_VALIDATION_COLUMNS, "places"]
    headers = _lookup_source_setting(
        lambda layout: [
            f.header for f in (layout.fields if with_free_text else layout.used)
        ],
        _STRING_ARRAY_TYPE,
    )
    column_indices = transform(
        headers, lambda header: array_position("_header", header).cast("int") - 1
    )
    data_lines = when(col("status") == READ, F.slice("_lines", 2, size("_lines")))
    return (
        _validate_files(files)
        .withColumn("places", column_indices)
        .select(*file_columns, posexplode_outer(data_lines).alias("record_no", "_line"))
        .withColumn("_fields", _split_fields(col("_line")))
        .select(*file_columns, "record_no", *_build_positional_columns())
    )


@cache
def _build_positional_columns() -> tuple[Column, ...]:
    max_fields = max(len(layout.fields) for layout in LAYOUTS.values())
    cells = (
        _unquote(get("_fields", get("places", index))) for index in range(max_fields)
    )
    return tuple(cell.alias(f"cell_{index}") for index, cell in enumerate(cells))


@cache
def _build_named_columns(fields: tuple[Field, ...]) -> tuple[Column, ...]:
    def build_column(index: int, field: Field) -> Column:
        value = null_if_missing(col(f"cell_{index}"))
        is_column_missing = get("places", index) < 0
        return (
            value
            if field.stand_in is None
            else when(is_column_missing, field.stand_in).otherwise(value)
        )

    return tuple(
        build_column(index, field).alias(field.name)
        for index, field in enumerate(fields)
    )
