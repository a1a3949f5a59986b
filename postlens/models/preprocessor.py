"""Feature preprocessing: impute nulls, encode categories and standardise numeric features.

MLlib's stages would give different results: its scaler divides by the sample standard deviation, its imputer
does not interpolate medians and its indexer cannot encode unseen categories as -1.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    isnan,
    lit,
    struct,
)

from postlens.errors import InvalidInputError, MissingInputError
from postlens.frames import (
    collect_bounded,
    constant,
    require_columns,
    create_small_frame,
)
from postlens.operators.ranks import (
    unpivot_columns,
    compute_exact_quantiles,
    with_running_totals,
    value_counts,
)
from postlens.schema import CATEGORICAL_FEATURES, FEATURES, UNKNOWN

MAX_FEATURES = 1_000
MAX_CATEGORIES = 100_000
UNSEEN_CODE = -1

TABLE_SCHEMA = (
    "feature_idx int, feature string, categories array<string>, center double, spread double, "
    "mode_value string, median_value double"
)


@dataclass(frozen=True)
class Encoding:
    """Fitted encoding parameters for one feature. ``categories`` is None for numeric features."""

    feature: str
    categories: tuple[str, ...] | None = None
    center: float = 0.0
    spread: float = 1.0
    mode_value: str | None = None
    median_value: float | None = None

    def encode(self) -> Column:
        """Return the category index (-1 if unseen), or the standardised value for a numeric feature."""
        fill_value = self.median_value if self.categories is None else self.mode_value
        value = (
            col(self.feature)
            if fill_value is None
            else coalesce(self.feature, lit(fill_value))
        )
        if self.categories is None:
            return (value - self.center) / self.spread
        return array_position(constant(self.categories, "array<string>"), value) - 1.0


@dataclass(frozen=True)
class Preprocessor:
    """A model's feature encodings, ordered by feature index."""

    encodings: tuple[Encoding, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, impute: bool = False
    ) -> "Preprocessor":
        """Fit on ``df``: string columns are ordinal-encoded in code point order, and the rest are standardised.

        With ``impute``, also fit modes and exact medians for filling nulls at transform time. The output of
        ``add_features`` has no nulls, so training can skip the sort this requires.
        """
        fill_values = fit_imputation_values(df, features) if impute else {}
        [fitted] = cls.fit_each(impute_nulls(df, fill_values), [lit(True)], features)

        def with_fill_value(encoding: Encoding) -> Encoding:
            field = "median_value" if encoding.categories is None else "mode_value"
            return replace(encoding, **{field: fill_values.get(encoding.feature)})

        return cls(tuple(map(with_fill_value, fitted.encodings)))

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        conditions: Sequence[Column],
        features: Sequence[str] = FEATURES,
    ) -> list["Preprocessor"]:
        """Fit on the rows matching each condition, in two shared passes. The rows must have no missing values."""
        string_cols, numeric_cols = split_columns_by_type(df, features)
        flagged_df = df.select(array(*conditions).alias("_sets"), *features)
        categories = _fit_categories(flagged_df, string_cols, len(conditions))
        encodings_by_set = map(
            dict.__or__,
            categories,
            _fit_scalers(flagged_df, numeric_cols, len(conditions)),
        )
        return [
            cls(tuple(encodings[name] for name in features))
            for encodings in encodings_by_set
        ]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Preprocessor":
        """Load a preprocessor from the output of ``to_table``. The two imputation columns are optional."""
        require_columns(
            table,
            ["feature_idx", "feature", "categories", "center", "spread"],
            "preprocessor table",
        )
        rows = (
            collect_bounded(table, MAX_FEATURES, "features")
            .sort_by("feature_idx")
            .to_pylist()
        )
        if not rows:
            raise MissingInputError("The preprocessor table is empty.")
        if [row["feature_idx"] for row in rows] != list(range(len(rows))):
            raise InvalidInputError(
                "The preprocessor's features are not numbered from 0 without gaps."
            )
        return cls(tuple(_encoding_from_row(row) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a table with one row per feature. Numeric features have an empty category list."""
        rows = (
            (index, feature, list(categories or ()), *rest)
            for index, (feature, categories, *rest) in enumerate(
                map(astuple, self.encodings)
            )
        )
        return create_small_frame(spark, rows, TABLE_SCHEMA)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in order."""
        return tuple(encoding.feature for encoding in self.encodings)

    @cached_property
    def columns(self) -> dict[str, Column]:
        """The encoded column expressions, keyed by feature name."""
        return {encoding.feature: encoding.encode() for encoding in self.encodings}

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its encoded value."""
        return df.withColumns(self.columns)


def fit_imputation_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | float]:
    """Return the mode of each string column (lowest value on ties) and the exact median of each numeric column.

    Columns with only missing values default to "unknown" or 0.
    """
    string_cols, numeric_cols = split_columns_by_type(df, columns)
    fill_values = {
        **dict.fromkeys(string_cols, UNKNOWN),
        **dict.fromkeys(numeric_cols, 0.0),
    }
    if string_cols:
        mode = F.min(struct(-col("n"), "value"))["value"]
        fill_values.update(
            count_categories(df, string_cols).groupBy("feature").agg(mode).collect()
        )
    if numeric_cols:
        values_df = unpivot_columns(df, numeric_cols).filter(~isnan("value"))
        fill_values.update(
            compute_exact_quantiles(values_df, ["feature"], "value", {"median": 0.5})
            .drop("n_rows")
            .collect()
        )
    return fill_values


def impute_nulls(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls with ``fill_values``. Numeric columns are cast to double because medians can be fractional."""
    if not fill_values:
        return df
    casts = {
        name: col(name).cast("double")
        for name, value in fill_values.items()
        if not isinstance(value, str)
    }
    return df.withColumns(casts).na.fill(dict(fill_values))


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for the string ``columns`` as rows of ``feature``, ``value`` and ``n``."""
    return value_counts(unpivot_columns(df, columns, "string"), ["feature"], "value")


def compute_category_coverage(
    new: DataFrame,
    training_df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return each ``category`` in ``new``, its ``code`` as fitted on ``training_df`` and its count in each input."""
    known_df = with_running_totals(
        count_categories(training_df, columns),
        ["feature"],
        ["value"],
        {"place": lit(1)},
    )
    return (
        count_categories(new, columns)
        .withColumnRenamed("n", "n_new")
        .join(known_df, ["feature", "value"], "left")
        .select(
            "feature",
            col("value").alias("category"),
            coalesce(col("place_through") - 1, lit(UNSEEN_CODE))
            .cast("int")
            .alias("code"),
            "n_new",
            coalesce("n", lit(0)).alias("n_training"),
        )
    )


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into string and non-string columns."""
    require_columns(df, columns, "feature table")
    dtypes = dict(df.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    return string_cols, [name for name in columns if name not in string_cols]


def _fit_categories(
    flagged_df: DataFrame, columns: Sequence[str], n_sets: int
) -> list[dict[str, Encoding]]:
    """Fit each column's categories per training set, using the membership flags in ``_sets``."""
    category_rows = []
    if columns:
        distinct_df = (
            flagged_df.unpivot("_sets", columns, "feature", "value").dropna().distinct()
        )
        category_rows = collect_bounded(
            distinct_df, MAX_CATEGORIES * n_sets, "distinct categories"
        ).to_pylist()

    def build_encoding(name: str, set_no: int) -> Encoding:
        categories = {
            row["value"]
            for row in category_rows
            if row["feature"] == name and row["_sets"][set_no]
        }
        return Encoding(name, tuple(sorted(categories)))

    return [
        {name: build_encoding(name, set_no) for name in columns}
        for set_no in range(n_sets)
    ]


def _fit_scalers(
    flagged_df: DataFrame, columns: Sequence[str], n_sets: int
) -> list[dict[str, Encoding]]:
    """Fit each column's mean and population standard deviation per training set.

    Constant columns use their value as the center and a spread of 1. Rows are aggregated by set membership, and the
    group statistics are then pooled for each set.
    """
    stats_template = "array(count(`{0}`), avg(`{0}`), var_pop(`{0}`), min(`{0}`), max(`{0}`)) AS `{0}`"
    groups = (
        flagged_df.groupBy("_sets")
        .agg(*map(expr, map(stats_template.format, columns)))
        .collect()
        if columns
        else []
    )

    def build_encoding(name: str, set_no: int) -> Encoding:
        group_stats = sorted(
            group[name] for group in groups if group["_sets"][set_no] and group[name][0]
        )
        sizes, means, variances, minimums, maximums = np.array(
            group_stats or [[0.0] * 5]
        ).T
        if minimums.min() == maximums.max():
            return Encoding(name, center=float(minimums.min()))
        mean = np.average(means, weights=sizes)
        return Encoding(
            name,
            None,
            float(mean),
            math.sqrt(np.average(variances + (means - mean) ** 2, weights=sizes)),
        )

    return [
        {name: build_encoding(name, set_no) for name in columns}
        for set_no in range(n_sets)
    ]


def _encoding_from_row(row: Mapping) -> Encoding:
    is_categorical = bool(row["categories"]) or row["feature"] in CATEGORICAL_FEATURES
    categories = tuple(row["categories"]) if is_categorical else None
    fill_values = row.get("mode_value"), row.get("median_value")
    return Encoding(
        row["feature"], categories, row["center"], row["spread"], *fill_values
    )
