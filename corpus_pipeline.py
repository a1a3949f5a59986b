"""Prepare LLM training data: language filtering, deduplication, decontamination, PII masking and tokenisation.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the input columns. Every stage handles empty input, nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from postlens.frames import spread
from postlens.llm import pieces
from postlens.llm.decontamination import drop_contaminated
from postlens.llm.jaccard import drop_near_duplicates
from postlens.llm.language import fit_languages, filter_by_language_score
from postlens.llm.personal_data import mask_personal_data
from postlens.llm.queries import SENTENCEPIECE_MODEL
from postlens.llm.tasks import read_tokenizer_file
from postlens.sources.tables import read_table
from postlens.storage import materialise_as_parquet


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, then drop documents with no letters or a low score."""
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders and bring ``n_chars`` up to date. Every document stays."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, SentencePiece ``ids`` and ``n_tokens``, including BOS and EOS tokens."""
    encoded_df = pieces.encode(
        docs, pieces.SentencePieceModel(read_tokenizer_file(SENTENCEPIECE_MODEL))
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("personal_data", mask_pii),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(
            stage(spark, spread(docs, "doc_id"), sf_dir), name
        )
    return docs
