"""Test ``KeySet`` against Python set membership, and check how many rows it filters out before the shuffle."""

import pytest
from pyspark.sql.functions import struct

from postlens.frames import create_small_frame
from postlens.llm import key_sets
from postlens.llm.key_sets import KeySet
from tests.llm.support import get_physical_plan
from tests.support import assert_rows_equal

IDS = [None, None, 3, 3, *range(300)]


def make_keyed_df(spark, ids):
    return create_small_frame(spark, zip(ids), "id bigint").withColumn(
        "key", struct("id")
    )


@pytest.mark.parametrize("slots", [1, key_sets.FILTER_SLOTS])
@pytest.mark.parametrize("chosen", [[], [None, 3], [None, 3, 999, *range(0, 300, 3)]])
def test_keep_and_drop_are_exact_even_with_saturated_filter(
    spark, beyond_broadcast, monkeypatch, slots, chosen
):
    monkeypatch.setattr(key_sets, "FILTER_SLOTS", slots)
    key_set = KeySet(make_keyed_df(spark, chosen).select("key"))
    df = make_keyed_df(spark, IDS)
    assert_rows_equal(
        key_set.keep(df).drop("key"), [(row_id,) for row_id in IDS if row_id in chosen]
    )
    assert_rows_equal(
        key_set.drop(df).drop("key"),
        [(row_id,) for row_id in IDS if row_id not in chosen],
    )


def test_small_key_set_avoids_shuffle(spark):
    assert "hashpartitioning" not in get_physical_plan(
        KeySet(spark.range(10)).drop(spark.range(1_000))
    )


def test_false_positive_rate_is_low_at_eight_keys_per_slot(
    spark, beyond_broadcast, monkeypatch
):
    monkeypatch.setattr(key_sets, "FILTER_SLOTS", 1_024)
    unmatched_df = spark.range(10_000, 110_000)
    assert (
        KeySet(spark.range(8 * 1_024))._sift(unmatched_df, passing=True).count() < 4_000
    )
