"""Test helpers for small document tables, with the edge cases that every operator must handle."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from postlens.frames import create_small_frame

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!! ???",
    "12345",
    "x",
    "  two  spaces   and a tail ",
    "tab\there\r\nand\x00nul\x0bthere\x1f.",
    "İstanbul ΟΔΟΣ straße ǅ é é ́lone K",
    "no break   wide　space line\u0085next ​zero",
    "日本語のテキスト 😀👍🏽 \U0010ffff",
    "▁marker ▁ in▁side▁▁ ▁",
    "<|endoftext|>special <|startoftext|>, <|ENDOFTEXT|> <s> </s> <unk>.",
    "it's they'll we'VE 'quoted' a.b,c;d:e!f?g...",
    "﻿mark",
    "w" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row term terms score spans ids n_rows words signature lang_pred node n_bytes content".split()


def make_documents_df(spark, texts, partitions=3):
    """Create a DataFrame of ``texts`` with sequential ids starting at 0."""
    return create_small_frame(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(partitions)


def with_conflicting_columns(df):
    """Add a column for each name that could collide with an operator's internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df):
    """Collect rows into a dictionary keyed by the first column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_operator_row_counts(df):
    """Execute ``df`` and return the name and output row count of each plan operator that reports one, top down."""

    def walk(node):
        name = node.nodeName()
        metric = node.metrics().get(
            "pythonNumRowsReceived" if "Arrow" in name else "numOutputRows"
        )
        if metric.isDefined():
            yield name, metric.get().value()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))
