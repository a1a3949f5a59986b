"""Compute per-post SHAP values and publish feature importances and chart data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postlens.frames import run_concurrently, spread
from postlens.models.model import EngagementModel
from postlens.models.store import FULL_MODEL, load_model
from postlens.operators import attributions
from postlens.operators.features import build_feature_table
from postlens.operators.sampling import draw_sample, is_first_of_class
from postlens.storage import (
    materialise,
    materialise_as_parquet,
    write_json,
    write_table,
)

log = logging.getLogger(__name__)

IMPORTANCE_JSON = "feature_importance.json"
UNKNOWN_FEATURES_JSON = "unknown_features.json"
LOGGED_FEATURES = 5


def explain_posts(posts_df: DataFrame, model: EngagementModel) -> DataFrame:
    """Return features, scores and SHAP values for labelled posts."""
    return model.explain(build_feature_table(spread(posts_df)))


def explain_model(
    posts_df: DataFrame,
    model_dir: str,
    output_dir: str,
    model_name: str = FULL_MODEL,
    sample_size: int | None = None,
) -> DataFrame:
    """Explain a saved model on all posts, or on a uniform sample if ``sample_size`` is set.

    Writes ``feature_importance.json`` and the tables ``feature_importance``, ``top_features``, ``waterfalls``,
    ``distribution_points``, ``dependence_points`` and ``platform_comparison``. Returns ``feature_importance``.
    """
    spark = posts_df.sparkSession
    model = load_model(spark, model_dir, model_name)
    if sample_size is not None:
        posts_df = materialise(draw_sample(posts_df, sample_size))
    shap_df = materialise_as_parquet(explain_posts(posts_df, model), "explained")
    ranking_df = publish_importance(
        attributions.compute_feature_importance(shap_df), output_dir
    )
    feature_pairs = {
        name: partner
        for name, partner in attributions.DEPENDENCE_PARTNERS.items()
        if name in model.features
    }
    chart_builders = {
        "top_features": lambda: ranking_df.filter(
            col("importance_rank") <= attributions.TOP_FEATURES
        ),
        "distribution_points": lambda: attributions.build_beeswarm_points(
            shap_df, ranking_df
        ),
        "waterfalls": lambda: attributions.build_waterfall_bars(
            shap_df.filter(is_first_of_class(posts_df))
        ),
        "dependence_points": lambda: attributions.dependence(shap_df, feature_pairs),
        "platform_comparison": lambda: attributions.platform_comparison(shap_df),
    }
    run_concurrently(
        spark,
        lambda name: write_table(chart_builders[name](), output_dir, name),
        chart_builders,
    )
    return ranking_df


def publish_dependence(
    posts_df: DataFrame,
    model_dir: str,
    feature_pairs: Mapping[str, str | None],
    output_dir: str,
    model_name: str = FULL_MODEL,
) -> DataFrame:
    """Write and return ``dependence_points`` for each feature and its interaction partner in ``feature_pairs``.

    If a partner is None or not a model feature, the most strongly interacting feature is used instead and
    ``is_automatic`` is set. Requested features that are not in the model are logged, listed in
    ``unknown_features.json`` and skipped.
    """
    spark = posts_df.sparkSession
    model = load_model(spark, model_dir, model_name)
    unknown_features = [name for name in feature_pairs if name not in model.features]
    write_json(spark, unknown_features, output_dir, UNKNOWN_FEATURES_JSON)
    for name in unknown_features:
        log.warning("The model has no feature named '%s'.", name)

    shap_df = materialise_as_parquet(explain_posts(posts_df, model), "explained")
    partners = {
        name: partner
        for name, partner in feature_pairs.items()
        if name not in unknown_features
    }
    auto_paired_features = [
        name for name, partner in partners.items() if partner not in model.features
    ]
    partners |= attributions.find_strongest_interactions(shap_df, auto_paired_features)
    # If no requested feature is valid, use a placeholder pair so the empty table still has the right schema.
    points_df = attributions.dependence(
        shap_df, partners or {model.features[0]: model.features[0]}
    )
    is_automatic = col("feature").isin(auto_paired_features).alias("is_automatic")
    result_df = points_df.filter(lit(bool(partners))).select(
        *points_df.columns[:3], is_automatic, *points_df.columns[3:]
    )
    return write_table(result_df, output_dir, "dependence_points")


def publish_importance(importance_df: DataFrame, output_dir: str) -> DataFrame:
    """Write feature importances as a table and as a JSON object in feature order, and log the top features."""
    ranking_df = write_table(importance_df, output_dir, "feature_importance")
    rows = sorted(ranking_df.collect(), key=lambda row: row.feature_idx)
    write_json(
        ranking_df.sparkSession,
        {row.feature: row.mean_abs_shap for row in rows},
        output_dir,
        IMPORTANCE_JSON,
    )
    for row in sorted(rows, key=lambda row: row.importance_rank)[:LOGGED_FEATURES]:
        log.info(
            "%d. %s: mean absolute attribution %.4f",
            row.importance_rank,
            row.feature,
            row.mean_abs_shap,
        )
    return ranking_df
