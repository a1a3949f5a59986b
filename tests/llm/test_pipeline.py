"""Test that each corpus pipeline stage handles injected bad records and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from postlens.frames import create_small_frame
from postlens.llm import pieces, queries
from postlens.llm.tasks import read_tokenizer_file
from postlens.storage import materialise_as_parquet
from tests.llm.support import collect_by_id, read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def processor():
    return pieces.SentencePieceModel(
        read_tokenizer_file(queries.SENTENCEPIECE_MODEL)
    ).processor


def story(subject, n_sentences=40):
    return " ".join(
        f"On day {day} the {subject} went out." for day in range(n_sentences)
    )


def test_bad_records_are_handled_at_expected_stage(spark, tiny_data, processor):
    benchmark_text = read_table_rows(tiny_data, "benchmark")[0]["text"]
    # Synthetic documents; the email address is not real.
    texts = {
        1: story("fox"),
        2: story("fox") + " The end.",
        3: story("owl") + " " + benchmark_text,
        4: None,
        5: "",
        6: "123 !",
    }
    texts |= {
        7: story("cat") + " Write to cat@example.org",
        8: story("bee", 60_000),
        None: story("elk"),
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(create_small_frame(spark, [*rows, rows[0]], SCHEMA))

    ids_per_stage = [
        [1, 1, 2, 3, 7, 8, None],
        [1, 3, 7, 8, None],
        [1, 7, 8, None],
        [1, 7, 8, None],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, ids_per_stage):
        output_df = materialise_as_parquet(stage(spark, docs, tiny_data), name)
        assert output_df.dtypes == docs.dtypes and output_df.select(
            "key", "row"
        ).distinct().collect() == [("key", "row")]
        assert_rows_equal(output_df.select("doc_id"), zip(expected))
        docs = output_df

    texts[7] = story("cat") + " Write to [EMAIL]"
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in ids_per_stage[-1]],
    )
    encoded = collect_by_id(corpus_pipeline.STAGES[-1][1](spark, docs, tiny_data))
    decoded = {doc_id: processor.decode(row.ids) for doc_id, row in encoded.items()}
    assert decoded == {doc_id: texts[doc_id] for doc_id in ids_per_stage[-1]}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_all_null_rows(
    spark, tiny_data, name, stage
):
    assert (
        stage(spark, create_small_frame(spark, [], SCHEMA), tiny_data).collect() == []
    )
    expected_count = {"language_id": 0, "near_duplicates": 1}.get(name, 2)
    assert (
        len(
            stage(
                spark, create_small_frame(spark, [(None,) * 5] * 2, SCHEMA), tiny_data
            ).collect()
        )
        == expected_count
    )


def test_end_to_end_run_deduplicates_and_retains_most_documents(
    spark, tiny_data, processor
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(tiny_data, "documents")
    }
    encoded = collect_by_id(corpus_pipeline.run(spark, tiny_data))
    assert (
        0.8 * len(texts)
        < len(encoded)
        == len({texts[doc_id] for doc_id in encoded})
        < len(set(texts.values()))
    )
    assert all(
        row.n_tokens == len(row.ids) and "@" not in processor.decode(row.ids)
        for row in encoded.values()
    )
