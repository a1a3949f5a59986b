"""Detect credentials in texts, using only Spark SQL.

Regex rules detect secrets with a known format. In addition, every long string of encoding characters is a candidate,
and is reported as "random" unless the tests in ``randomness`` reject it as ordinary text.

A corpus has millions of candidates, so a fixed significance threshold would reject many real keys by chance. The
Benjamini-Hochberg procedure sets the threshold over the whole corpus instead, so that real keys make up at most about
``false_discovery_rate`` of the rejected candidates. The tests have low power on short strings and high power on long
ones, so each length class gets its own threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    floor,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from postlens.frames import text_at
from postlens.llm.randomness import with_randomness_scores
from postlens.llm.tasks import sanitise_text
from postlens.storage import materialise_as_parquet

RANDOM_KIND = "random"
# P-values are rounded up to a log-scale grid with this many steps per factor of e, down to a minimum of e^-64.
GRID_STEPS = 16
MAX_GRID_STEP = 64 * GRID_STEPS


@dataclass(frozen=True)
class Rule:
    """A detection rule: reports leftmost, non-overlapping matches whose ``group`` has at least ``min_length`` characters.

    The pattern must still match each matched substring without its surrounding text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Strings that are not encoded data: numbers, and digit-free words or paths that are single-case or capitalised.
_PLAIN_TOKEN_PATTERN = r"\A(?:[0-9+/_-]+|[A-Z+/_-]+|[A-Z]?[a-z+/_-]+)\z"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_length: int = 20,
    false_discovery_rate: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and secret ``spans``, sorted by start and then in ``rules`` order, with "random" last.

    A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code points; "random" spans also have an
    ``encoding`` and a ``p_value``. Different kinds may overlap. Null and empty texts have no spans. Every input row
    produces one output row and contributes to the thresholds, even if its id is null or duplicated. The texts are
    read once and never shuffled, and no secret is written to scratch storage.
    """
    all_rules = [
        *rules,
        Rule(
            RANDOM_KIND,
            rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{min_length},}}+)={{0,2}}",
            1,
        ),
    ]
    matches = materialise_as_parquet(
        _scan_matches(docs, all_rules, id_column, text_column), "secret-matches"
    )

    offset_window = (
        Window.partitionBy("row", "search")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    by_row = matches.filter(col("search").isNotNull()).repartition("row")
    with_offsets = by_row.withColumn(
        "end", F.sum(col("gap") + col("length")).over(offset_window)
    )
    with_thresholds = with_offsets.join(
        broadcast(_fdr_thresholds(matches, false_discovery_rate)),
        "length_class",
        "left",
    )

    looks_random = col("step") < coalesce("clearing_step", lit(MAX_GRID_STEP + 1))
    is_secret = when(col("search") < len(rules), col("is_long_enough")).otherwise(
        looks_random
    )
    span = struct(
        text_at([rule.kind for rule in all_rules], col("search")).alias("kind"),
        (col("end") - col("length")).alias("start"),
        "end",
        "encoding",
        exp("log_p").alias("p_value"),
    )
    entries = collect_list(
        when(is_secret, struct(span["start"], "search", span.alias("span")))
    )
    matched_docs = (
        with_thresholds.groupBy("row", "id")
        .agg(sort_array(entries)["span"].alias("spans"))
        .drop("row")
    )
    unmatched_docs = matches.filter(col("search").isNull()).select(
        "id", array().alias("spans")
    )
    return matched_docs.unionByName(unmatched_docs).toDF(id_column, "spans")


def _scan_matches(
    docs: DataFrame, all_rules: Sequence[Rule], id_column: str, text_column: str
) -> DataFrame:
    """Return one row per match, without the matched text. A text with no matches gets one row with a null ``search``.

    The last rule must be the one that finds candidates for the randomness tests.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_column).alias("id"),
        sanitise_text(text_column).alias("text"),
    )
    extracted = texts.withColumns(
        {
            f"found_{i}": regexp_extract_all("text", lit(rule.pattern), 0)
            for i, rule in enumerate(all_rules)
        }
    )
    match_structs = concat(
        *(
            _describe_matches(col(f"found_{i}"), i, rule)
            for i, rule in enumerate(all_rules)
        )
    )
    matches = extracted.select(
        "row", "id", posexplode_outer(match_structs).alias("ordinal", "match")
    )

    is_candidate = (col("search") == len(all_rules) - 1) & ~col("value").rlike(
        _PLAIN_TOKEN_PATTERN
    )
    candidates = matches.select("row", "id", "ordinal", "match.*").withColumn(
        "value", when(is_candidate, col("value"))
    )
    scored = with_randomness_scores(candidates, "value")
    step = when(
        col("log_p").isNotNull(),
        least(floor(-col("log_p") * GRID_STEPS), lit(MAX_GRID_STEP)),
    )
    return scored.withColumns(
        {"length_class": floor(2 * log2(length("value"))), "step": step}
    ).drop("value")


def _describe_matches(matches: Column, rule_index: int, rule: Rule) -> Column:
    """Build a struct per match with its length and the length of the preceding gap, used to compute offsets."""
    gaps = when(
        size(matches) > 0, F.slice(split("text", rule.pattern), 1, size(matches))
    ).otherwise(matches)

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group)
        return struct(
            lit(rule_index).alias("search"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(value) >= rule.min_length).alias("is_long_enough"),
            value.alias("value"),
        )

    return zip_with(gaps, matches, build_match_struct)


def _fdr_thresholds(matches: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the minimum grid step at which Benjamini-Hochberg rejects a candidate, for each length class.

    There are at most 62 classes, each with at most ``MAX_GRID_STEP`` + 1 counts.
    """
    counts = (
        matches.filter(col("step").isNotNull()).groupBy("length_class", "step").count()
    )
    class_window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("count").over(
        class_window.orderBy(desc("step"))
    ) / F.sum("count").over(class_window)
    flagged = counts.withColumn(
        "clears",
        exp(-col("step") / GRID_STEPS) <= false_discovery_rate * cumulative_fraction,
    )
    return (
        flagged.filter("clears")
        .groupBy("length_class")
        .agg(F.min("step").alias("clearing_step"))
    )
