"""Report feature drift in new exports and drafts relative to the training data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from postlens.models.drafts import add_draft_features
from postlens.operators.adapters import union_exports
from postlens.operators.drift import feature_drift
from postlens.operators.features import add_features
from postlens.operators.labelling import label_posts
from postlens.operators.requests import select_valid_drafts, validate_and_deduplicate
from postlens.schema import VIEW_FEATURES
from postlens.storage import write_table


def report_drift(
    archive: DataFrame,
    exports: Mapping[str, DataFrame],
    requests_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Compare the labelled ``exports`` and valid drafts in ``requests_df`` with the training data in ``archive``.

    Writes and returns ``feature_drift``, with one row per population, platform and feature. View features are
    excluded for drafts, which have no view counts.
    """
    populations = {
        "exports": add_features(label_posts(union_exports(exports))),
        "drafts": add_draft_features(
            select_valid_drafts(validate_and_deduplicate(requests_df))
        ).drop(*VIEW_FEATURES),
    }
    return write_table(
        feature_drift(add_features(archive), populations), output_dir, "feature_drift"
    )
