"""Predefined corpus reports with the signature ``query(spark, data_dir)``, each run over a full table.

They summarise an operator's spans, ids and texts as counts and digests that are easy to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from postlens.frames import spread
from postlens.llm import pieces, secret_scan
from postlens.llm.decontamination import find_contamination
from postlens.llm.jaccard import cluster_near_duplicates
from postlens.llm.language import fit_languages, identify_language
from postlens.llm.main_text import main_text
from postlens.llm.personal_data import RECOGNISERS, find_personal_data
from postlens.llm.tasks import read_tokenizer_file
from postlens.llm.token_counts import TokenCounter, count_tokens
from postlens.llm.warc_reader import header_field, read_records
from postlens.llm.warc_writer import (
    PAGE_ID_FIELD,
    REFERS_TO_FIELD,
    REVISIT,
    payload_digest,
    write_archives,
)
from postlens.sources.tables import read_table
from postlens.storage import new_scratch_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
HOLDOUT_MODULUS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of them and holding out the rest to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    predictions = docs.select(
        "doc_id",
        identify_language(spark, fit_languages(docs.filter(~is_held_out))).alias(
            "prediction"
        ),
    )
    return predictions.select("doc_id", is_held_out.alias("held_out"), "prediction.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with the benchmark, and which items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the decoded text."""
    model = pieces.SentencePieceModel(read_tokenizer_file(SENTENCEPIECE_MODEL))
    return pieces.encode(read_documents(spark, data_dir), model).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        pieces.ids_sha256().alias("ids_sha256"),
        sha2(pieces.decode(spark, model), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    texts = pages.select("page_id", "url", main_text().alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using five-word shingles and Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    docs = read_documents(spark, data_dir)
    counts = count_tokens(
        docs, TokenCounter(read_tokenizer_file(WORD_TOKENIZER)).learn(docs)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _span_report(findings, [rule.kind for rule in secret_scan.RULES])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    findings = read_documents(spark, data_dir).select(
        "doc_id", find_personal_data().alias("spans")
    )
    return _span_report(
        findings, [recogniser.kind for recogniser in RECOGNISERS if recogniser.always]
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each record.

    A response's size and digest are computed from its payload. A revisit has no payload, so its headers are used.
    """
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    is_revisit = col("record_type") == REVISIT
    declared_size = header_field("http_header", "Content-Length").cast("bigint")
    declared_digest = substring_index(
        header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    return read_records(spark, archive_dir).select(
        header_field("header", PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(payload_digest(col("payload")))
        .alias("payload_digest"),
        "record_type",
        header_field("header", REFERS_TO_FIELD).cast("bigint").alias("refers_to"),
    )


def _span_report(findings: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Return a count per base kind, a digest of those spans, and all spans as comma-separated "kind:start:end"."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return findings.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")
