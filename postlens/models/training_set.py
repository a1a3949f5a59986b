"""Training posts with their fitted preprocessor and the statistics needed for training.

Statistics for multiple subsets of one table, such as cross-validation folds, are computed together. Rows are
aggregated once by set membership, and the partial aggregates are then combined for each set.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    explode,
    getbit,
    least,
    lit,
    posexplode,
    try_mod,
    when,
)

from postlens.errors import InvalidInputError
from postlens.frames import collect_bounded, alias_columns
from postlens.models.preprocessor import Encoding, Preprocessor
from postlens.operators.ranks import with_running_totals
from postlens.schema import FEATURES, KEY_COLUMN, LABEL_COLUMN

# Bin indices must fit in one byte.
MAX_BINS = 255


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Posts with their feature columns, and the preprocessor fitted on them.

    ``bin_edges(bins)`` returns the encoded, inclusive upper edges of at most ``bins`` bins per feature.
    """

    posts: DataFrame
    preprocessor: Preprocessor
    n_rows: int
    n_high: int
    bin_edges: Callable[[int], list[np.ndarray]]

    @classmethod
    def of(cls, posts: DataFrame, features: Sequence[str] = FEATURES) -> "TrainingSet":
        """Build a single training set from all of ``posts``."""
        return cls.each_of(posts, [lit(True)], features)[0]

    @classmethod
    def each_of(
        cls,
        posts: DataFrame,
        conditions: Sequence[Column],
        features: Sequence[str] = FEATURES,
    ) -> list["TrainingSet"]:
        """Build one training set per filter condition, using the same number of passes as for a single set."""
        posts = posts.select(
            KEY_COLUMN, LABEL_COLUMN, *features, array(*conditions).alias("_sets")
        )
        set_masks = [col("_sets")[set_idx] for set_idx in range(len(conditions))]
        label_filters = (lit(True), col(LABEL_COLUMN) == 0, col(LABEL_COLUMN) == 1)
        sizes = posts.agg(
            *(
                array(*(count_if(mask & cond) for cond in label_filters))
                for mask in set_masks
            )
        ).first()
        if n_unlabelled := max(
            n_rows - n_low - n_high for n_rows, n_low, n_high in sizes
        ):
            raise InvalidInputError(
                f"{n_unlabelled:,} training posts have an {LABEL_COLUMN} that is neither 0 nor 1."
            )
        preprocessors = Preprocessor.fit_each(posts, set_masks, features)
        get_all_edges = cache(
            partial(
                _compute_bin_edges, posts, preprocessors, [size[0] for size in sizes]
            )
        )

        def get_edges(set_idx: int, bins: int) -> list[np.ndarray]:
            return get_all_edges(bins)[set_idx]

        return [
            cls(
                posts.filter(set_masks[set_idx]),
                preprocessors[set_idx],
                n_rows,
                n_high,
                partial(get_edges, set_idx),
            )
            for set_idx, (n_rows, _, n_high) in enumerate(sizes)
        ]

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in order."""
        return self.preprocessor.features

    @property
    def encoded(self) -> DataFrame:
        """The key, label and encoded features of the posts."""
        return self.preprocessor.transform(self.posts).drop("_sets")

    @property
    def has_both_classes(self) -> bool:
        """Whether the set contains both HIGH and LOW posts."""
        return 0 < self.n_high < self.n_rows

    @property
    def high_share(self) -> float:
        """The fraction of HIGH posts, or 0.5 if the set is empty."""
        return self.n_high / self.n_rows if self.n_rows else 0.5

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds of the HIGH class."""
        return math.log(self.n_high / (self.n_rows - self.n_high))


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> tuple[float, ...]:
    """Return the mean of each of ``columns``, or 0 if there are no rows."""
    return tuple(mean or 0.0 for mean in df.agg(*map(avg, columns)).first())


def _compute_bin_edges(
    posts: DataFrame,
    preprocessors: Sequence[Preprocessor],
    sizes: Sequence[int],
    bins: int,
) -> list[list[np.ndarray]]:
    """Compute the bin edges for each training set and feature.

    Bins are roughly equal-frequency, except that a very frequent value, such as 0 for a count that most platforms
    do not report, takes only one bin. The edges are exact and therefore deterministic. Encoding preserves order,
    so raw values are counted once for all sets and only the edges are encoded.
    """
    if not 2 <= bins <= MAX_BINS:
        raise InvalidInputError(
            f"The number of bins must lie between 2 and {MAX_BINS}."
        )
    shared_encodings = [
        _merge_encodings(encodings)
        for encodings in zip(*(prep.encodings for prep in preprocessors))
    ]
    membership = sum(
        when(col("_sets")[set_idx], 1 << set_idx).otherwise(0)
        for set_idx in range(len(sizes))
    )
    exploded = posexplode(
        array(*(encoding.encode() for encoding in shared_encodings))
    ).alias("feature_idx", "value")
    unpivoted = posts.select(membership.alias("membership"), exploded).filter(
        "membership > 0 AND value IS NOT NULL"
    )
    count_exprs = {
        f"n{i}": F.sum(getbit("membership", lit(i))) for i in range(len(sizes))
    }
    counts = unpivoted.groupBy("feature_idx", "value").agg(*alias_columns(count_exprs))

    weights = {
        f"mass{i}": least(f"n{i}", lit(math.ceil(size / bins)))
        for i, size in enumerate(sizes)
    }
    distinct_flags = {f"distinct{i}": least(f"n{i}", lit(1)) for i in range(len(sizes))}
    ranked = with_running_totals(
        counts, ["feature_idx"], ["value"], weights | distinct_flags
    )

    def set_index_if_edge(i: int) -> Column:
        weight = weights[f"mass{i}"]
        cumulative = col(f"mass{i}_through")
        total = col(f"mass{i}_total")
        fills_bin = try_mod(cumulative * bins, total) < weight * bins
        return when((weight > 0) & (fills_bin | (col(f"distinct{i}_total") <= bins)), i)

    edge_set_indices = array_compact(array(*map(set_index_if_edge, range(len(sizes)))))
    edges = ranked.select(
        explode(edge_set_indices).alias("set_no"), "feature_idx", "value"
    )
    collected_edges = collect_bounded(
        edges, bins * len(shared_encodings) * len(sizes), "bin edges"
    ).sort_by("value")
    set_indices, feature_indices, values = (
        column.to_numpy() for column in collected_edges.columns
    )
    return [
        [
            _recode(
                values[(set_indices == set_idx) & (feature_indices == feature_idx)],
                shared_encoding,
                set_encoding,
            )
            for feature_idx, (shared_encoding, set_encoding) in enumerate(
                zip(shared_encodings, prep.encodings)
            )
        ]
        for set_idx, prep in enumerate(preprocessors)
    ]


def _merge_encodings(encodings: Sequence[Encoding]) -> Encoding:
    """Merge one feature's encodings across sets, leaving numbers unscaled and taking the union of categories."""
    if encodings[0].categories is None:
        return Encoding(encodings[0].feature)
    return Encoding(
        encodings[0].feature,
        tuple(sorted({name for enc in encodings for name in enc.categories})),
    )


def _recode(values: np.ndarray, source: Encoding, target: Encoding) -> np.ndarray:
    if target.categories is None:
        return (values - target.center) / target.spread
    return np.array(
        [target.categories.index(source.categories[int(code)]) for code in values],
        np.float64,
    )
