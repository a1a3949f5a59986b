"""Queries that validate drafts and score them with the stored pre-publication model."""

from pyspark.sql import DataFrame, SparkSession

from postlens.frames import spread
from postlens.jobs.score import score_drafts
from postlens.models import drafts
from postlens.models.model import EngagementModel
from postlens.models.store import DRAFT_MODEL, load_model
from postlens.operators.requests import (
    REQUEST_KEY,
    select_valid_drafts,
    validate_and_deduplicate,
)
from postlens.sources.tables import read_table
from postlens.storage import new_scratch_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ten draft fields and timing flags, with the names of any invalid fields."""
    requests = read_table(spark, data_dir, "draft_requests").select(
        REQUEST_KEY, "payload"
    )
    return validate_and_deduplicate(spread(requests, REQUEST_KEY)).drop("payload")


def score_drafts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid request's class, label, confidence and reason to JSON, then read the output back."""
    return score_drafts(
        read_table(spark, data_dir, "draft_requests"),
        data_dir,
        new_scratch_path(spark, "scoring"),
    )


def draft_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two features that contribute most to each draft's prediction, with their signed values."""
    explained_df = drafts.add_top_features(*_load_drafts_and_model(spark, data_dir))
    return explained_df.select(
        REQUEST_KEY, "margin", "driver_1", "value_1", "driver_2", "value_2"
    )


def draft_advice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plain-English assessment of each draft and the single edit that would improve it most."""
    return drafts.recommend_edits(*_load_drafts_and_model(spark, data_dir))


def best_posting_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posting hour that maximises each draft's probability of high engagement."""
    return drafts.find_best_hours(*_load_drafts_and_model(spark, data_dir))


def _load_drafts_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, EngagementModel]:
    return select_valid_drafts(validate_requests(spark, data_dir)), load_model(
        spark, data_dir, DRAFT_MODEL
    )
