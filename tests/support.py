"""Shared assertion helpers and test data builders."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from postlens.frames import create_small_frame
from postlens.plans.sql import build_statement
from postlens.schema import KEY_COLUMN, LABELLED_POST_COLUMN_TYPES
from postlens.sources.layouts import LAYOUTS
from postlens.storage import materialise

POSTS_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {KEY_COLUMN: "bigint", **LABELLED_POST_COLUMN_TYPES}.items()
)

VALID_DRAFT = {
    "platform": "twitter",
    "post_type": "Photo",
    "post_hour": 19,
    "post_weekday": 5,
    "has_media": 1,
    "is_video": 0,
    "is_paid": 0,
    "caption_length": 20,
    "hashtag_count": 2,
    "follower_count": 4000,
}


def make_draft_payload(**overrides):
    return json.dumps({**VALID_DRAFT, **overrides})


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = df.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(row):
        non_float_keys = [
            (value is None, 0 if value is None else value)
            for value in row
            if not isinstance(value, float)
        ]
        return str(non_float_keys), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df, expected):
    """Assert that ``df`` contains exactly the expected rows, ignoring order, with a float tolerance of 1e-9."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query_name, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        relation = connection.sql(build_statement(query_name))
        assert df.columns == relation.columns
        assert_rows_equal(df, relation.fetchall())


def evaluate(spark, column_fn, values, dtype="string"):
    """Apply a column function to ``values`` and collect the results."""
    df = create_small_frame(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def make_export_df(spark, source, records):
    """Build a staged export DataFrame with sequential IDs starting at 0. Unspecified fields are null."""
    field_names = [field.name for field in LAYOUTS[source].fields]
    rows = [
        (index, *map(record.get, field_names)) for index, record in enumerate(records)
    ]
    return create_small_frame(
        spark,
        rows,
        ", ".join(
            [f"{KEY_COLUMN} bigint", *(f"{name} string" for name in field_names)]
        ),
    )


def write_files(root, contents):
    """Write ``contents``, a mapping of relative paths to bytes, under ``root`` and return the root path."""
    for relative_path, content in contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


def make_random_posts(spark, n_posts, seed=0):
    """Generate posts whose label depends on views, followers and hour, including some null and invalid values."""
    rng, rows = np.random.default_rng(seed), []
    for post_id in range(n_posts):
        platform = str(
            rng.choice(
                ["youtube", "twitter", "facebook", "tiktok"], p=[0.6, 0.2, 0.1, 0.1]
            )
        )
        post_type = str(rng.choice(["Video", "Photo", "Text"]))
        hour, weekday, is_paid, caption_length, hashtag_count = rng.integers(
            [-1, 0, 0, -2, 0], [25, 8, 2, 60, 12]
        ).tolist()
        followers, views = (int(count) for count in rng.lognormal([7, 9], 1.5))
        is_peak_hour = int(18 <= hour <= 22)
        margin = (
            1.2 * (math.log1p(views) - 9)
            + 0.9 * (math.log1p(followers) - 7)
            + 1.5 * is_peak_hour
            - 0.3
        )
        flags = [
            int(weekday > 5),
            is_peak_hour,
            int(post_type != "Text"),
            int(post_type == "Video"),
            is_paid,
        ]
        values = [
            platform,
            post_type,
            hour,
            weekday,
            *flags,
            caption_length,
            hashtag_count,
            followers,
            9,
            2,
            1,
            views,
        ]
        values_with_nulls = [None if rng.random() < 0.02 else value for value in values]
        rows.append((post_id, *values_with_nulls, int(rng.logistic() < margin)))
    return materialise(create_small_frame(spark, rows, POSTS_SCHEMA).coalesce(2))


def compute_rank_auc(labels, scores):
    """Compute ROC AUC from the Mann-Whitney rank-sum statistic."""
    is_high = np.asarray(labels) == 1
    n_high = is_high.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_high].sum() - n_high * (n_high + 1) / 2) / (
        n_high * (~is_high).sum()
    )


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
