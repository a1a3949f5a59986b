"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kołcz et al., 2004), in pure Spark SQL.

The lexicon contains the terms whose inverse document frequency (IDF) is within a range. This excludes both very
common words and rare ones, which are mostly typos. A document's first signature is the hash of its sorted, distinct
lexicon terms, so word order, case, punctuation and out-of-lexicon terms do not change it.

Changing a single lexicon term does change it, so each additional signature hashes only the terms in a random subset
of the lexicon. The subsets cover a quarter of the lexicon, an eighth, and so on. Dense subsets tolerate small edits
and serve as lookup keys; sparse subsets tolerate large edits and let ``estimate_jaccard`` score text similarity.
"""

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    first,
    get,
    inline,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from postlens.frames import constant
from postlens.llm.tasks import sanitise_text
from postlens.operators.lookups import GroupStats

MAX_BROADCAST_TERMS = 500_000

# Prepended to every document's terms and included in every lexicon, so that joins never drop a document.
_SENTINEL_TERM = 0


@dataclass(frozen=True)
class IMatchSettings:
    """I-Match parameters. Fingerprints are comparable only if they use the same settings and lexicon.

    IDF is normalised as log(N / frequency) / log(N), from 0 for a term in all N documents to 1 for a term in a
    single document. On that scale, ``min_idf`` corresponds to a fraction of the documents that shrinks as N grows,
    so a cluster of duplicates can make its own terms too frequent for the lexicon. To prevent this, a term in at
    most ``common_share`` of the documents is never excluded as too common.

    There are ``subsets_per_level`` subsets at each of ``n_levels`` levels, and each level halves the subset size.
    With the defaults, texts that differ in up to three lexicon terms always match on one of the first four subsets.
    """

    min_idf: float = 0.1
    max_idf: float = 0.8
    min_terms: int = 5
    n_levels: int = 10
    subsets_per_level: int = 4
    seed: int = 42
    common_share: float = 0.5
    min_coverage: float = 0.2

    def subsets(self) -> list[dict[str, int]]:
        """Return each subset as an inclusive range of term hashes, which selects a pseudo-random sample of terms."""
        rng = random.Random(self.seed)
        first_level = (self.subsets_per_level - 1).bit_length()
        return [
            {
                "first": (bucket << 64 - level) - 2**63,
                "last": (bucket + 1 << 64 - level) - 2**63 - 1,
            }
            for level in range(first_level, first_level + self.n_levels)
            for bucket in rng.sample(range(2**level), self.subsets_per_level)
        ]


def fit_lexicon(
    docs: DataFrame,
    settings: IMatchSettings = IMatchSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Return the hash (``term``) and document frequency (``n_rows``) of each term in the IDF range."""
    n_docs = docs.count()
    terms = docs.select(explode(_term_hashes(text_column)).alias("term"))
    max_doc_freq = max(n_docs ** (1 - settings.min_idf), n_docs * settings.common_share)
    in_idf_range = col("n_rows").between(n_docs ** (1 - settings.max_idf), max_doc_freq)
    return (
        terms.groupBy("term")
        .agg(F.count("*").alias("n_rows"))
        .filter(in_idf_range | (col("term") == _SENTINEL_TERM))
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    settings: IMatchSettings = IMatchSettings(),
    keys: Sequence[str] = ("doc_id",),
    passthrough_columns: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``keys``, ``passthrough_columns`` and ``signatures``, full-lexicon signature first.

    If the lexicon covers fewer than ``min_terms``, or less than ``min_coverage``, of a document's terms, its
    signatures fall back to using all of its terms. This happens when duplicates make up most of a table.

    A subset that contains none of a document's terms gives a null signature. With fewer than ``min_terms`` terms in
    total, unrelated texts would collide, so the first signature is the hash of the exact text instead. Null is
    treated as empty, and identical texts always get identical signatures. Rows with the same keys and text are
    deduplicated. No shuffle is needed if ``docs`` is partitioned by some of its keys and the lexicon is broadcast.
    """
    key_names = [f"key_{i}" for i in range(len(keys))]
    tokenised_docs = docs.select(
        *(col(key).alias(name) for key, name in zip(keys, key_names)),
        xxhash64(sanitise_text(text_column)).alias("text_hash"),
        struct(*passthrough_columns).alias("carried"),
        _term_hashes(text_column).alias("terms"),
    )
    is_sentinel = col("term") == _SENTINEL_TERM
    # ``arrays_zip`` pads with nulls, so only a document's first row contains the full term list.
    explode_terms = inline(arrays_zip("terms", array("terms"))).alias(
        "term", "all_terms"
    )
    terms = tokenised_docs.select("*", explode_terms).withColumn(
        "carried", when(is_sentinel, col("carried"))
    )
    lexicon_lookup = GroupStats(
        lexicon.withColumn("is_known", lit(True)), ["term"], MAX_BROADCAST_TERMS
    )
    # A lexicon fitted on an empty corpus produces no output rows.
    joined_terms = lexicon_lookup.attach(terms.drop("terms"), "left").filter(
        lit(lexicon_lookup.n_groups > 0)
    )
    # Spark sorts all rows that it collects into lists. Most of a text's terms are in the lexicon, so collect only
    # the out-of-lexicon terms and subtract them from the full term list.
    sentinel_or_unknown = joined_terms.filter(is_sentinel | isnull("is_known"))
    doc_terms = sentinel_or_unknown.groupBy(*key_names, "text_hash").agg(
        first("carried", ignorenulls=True).alias("carried"),
        collect_list(when(~is_sentinel, col("term"))).alias("unknown_terms"),
        array_remove(first("all_terms", ignorenulls=True), _SENTINEL_TERM).alias(
            "all_terms"
        ),
    )
    doc_terms = doc_terms.withColumn(
        "terms", sort_array(array_except("all_terms", "unknown_terms"))
    )
    n_known = size("terms")
    n_total = size("all_terms")
    has_coverage = (n_known >= settings.min_terms) & (
        n_known >= n_total * settings.min_coverage
    )
    signature_terms = when(
        has_coverage | (n_total < settings.min_terms), col("terms")
    ).otherwise(sort_array("all_terms"))
    doc_terms = doc_terms.withColumn("terms", signature_terms)

    def hash_subset(subset: Column) -> Column:
        start = count_leading(col("terms"), lambda term: term < subset["first"])
        end = count_leading(col("terms"), lambda term: term <= subset["last"])
        # Selecting the terms by index is much cheaper than ``slice``, which first copies all terms.
        positions = F.slice(sequence(start - 1, end - 1), 2, size("terms"))
        return xxhash64(transform(positions, lambda position: get("terms", position)))

    full_signature = when(
        size("terms") >= settings.min_terms, xxhash64("terms")
    ).otherwise(col("text_hash"))
    subset_hashes = transform(
        constant(settings.subsets(), "array<struct<first: bigint, last: bigint>>"),
        hash_subset,
    )
    empty_hash = xxhash64(array().cast("array<bigint>"))
    subset_signatures = transform(
        subset_hashes, lambda signature: when(signature != empty_hash, signature)
    )
    result = doc_terms.select(
        *key_names, "carried.*", array_prepend(subset_signatures, full_signature)
    )
    return result.toDF(*keys, *passthrough_columns, "signatures")


def estimate_jaccard(
    left: Column, right: Column, settings: IMatchSettings = IMatchSettings()
) -> Column:
    """Estimate the Jaccard index J (0 to 1) of two documents' lexicon terms from their signatures.

    A subset's signatures match if it contains a shared term and no term unique to either document. That happens at
    about log2(1 / (1 - J)) levels, regardless of text length. Identical fingerprints give 1.
    """
    n_equal = size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal)
    )
    return when(left == right, 1.0).otherwise(
        1 - F.pow(2.0, -n_equal / settings.subsets_per_level)
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a colon-separated hexadecimal string, with nulls as empty fields."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":", "")
    )


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading values of a sorted array that satisfy ``predicate``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(predicate(get(values, next_count - 1)), next_count).otherwise(count)

    return aggregate(
        sequence(log2(size(values) + 1).cast("int"), lit(0)), lit(0), advance
    )


def _term_hashes(text_column: str) -> Column:
    """Return ``_SENTINEL_TERM``, then the distinct hashes of a text's lowercased runs of letters, marks and digits."""
    words = regexp_extract_all(
        lower(sanitise_text(text_column)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    hashes = transform(words, lambda word: xxhash64(word))
    return array_distinct(concat(array(lit(_SENTINEL_TERM).cast("bigint")), hashes))
