"""Read the Parquet tables of a data folder, and read and write the labelled post table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.frames import run_concurrently, require_columns
from postlens.functions.cells import null_if_missing, parse_number
from postlens.operators.sampling import with_content_keys
from postlens.schema import (
    KEY_COLUMN,
    LABEL_COLUMN,
    LABELLED_POST_COLUMN_TYPES,
    STORED_FEATURES,
)
from postlens.sources.layouts import LAYOUTS, SOURCES
from postlens.storage import materialise, require_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read the Parquet file or folder at ``path``. ``description`` names it in the error if it is missing."""
    return spark.read.parquet(require_path(spark, path, description))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return read_parquet(spark, f"{folder}/{name}.parquet", f"table {name}")


def read_exports(
    spark: SparkSession, folder: str, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read the staged export tables and return them keyed by source."""
    tables = run_concurrently(
        spark, lambda source: read_table(spark, folder, LAYOUTS[source].table), sources
    )
    return dict(zip(sources, tables))


def write_posts_csv(posts: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the 17 labelled post columns as CSV with a header, one file per task, and read them back."""
    output_df = posts.select(*LABELLED_POST_COLUMN_TYPES)
    path = f"{folder}/{name}"
    output_df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)
    return posts.sparkSession.read.csv(path, output_df.schema, **_CSV_OPTIONS)


def read_labelled_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled posts from CSV if ``path`` ends in ".csv", otherwise from Parquet.

    CSV columns are matched by header name. If there is no ``post_id`` column, it is derived from each post's content.
    """
    require_path(spark, path, "labelled post table")
    posts = (
        _read_posts_csv(spark, path)
        if path.rstrip("/").endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(posts, [*STORED_FEATURES, LABEL_COLUMN], "labelled post table")
    return (
        posts if KEY_COLUMN in posts.columns else materialise(with_content_keys(posts))
    )


def _read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)
    typed_columns = {
        name: (
            null_if_missing(col(name))
            if dtype == "string"
            else parse_number(col(name)).try_cast(dtype)
        )
        for name, dtype in LABELLED_POST_COLUMN_TYPES.items()
    }
    columns = {KEY_COLUMN: col(KEY_COLUMN).cast("bigint"), **typed_columns}
    return raw_df.select(
        *(
            column.alias(name)
            for name, column in columns.items()
            if name in raw_df.columns
        )
    )
