"""Resumable pipeline that normalises raw exports, trains a model and explains it, persisting output between stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from postlens.errors import InvalidInputError, MissingInputError
from postlens.jobs.explain import explain_posts, publish_importance
from postlens.jobs.normalise import POSTS_CSV, normalise_files
from postlens.jobs.train import MODEL_FOLDER, save_fitted
from postlens.models.model import Learner, fit_model
from postlens.models.presets import LEARNERS, PREFERRED_LEARNER
from postlens.models.store import load_model
from postlens.operators import metrics
from postlens.operators.attributions import compute_feature_importance, shap
from postlens.operators.features import build_feature_table
from postlens.operators.sampling import (
    assign_split,
    select_test_split,
    select_train_split,
)
from postlens.schema import LABEL_COLUMN
from postlens.sources.tables import read_labelled_posts
from postlens.storage import materialise, read_json, write_json, write_table

STAGES = ("normalise", "train", "explain")
PROGRESS_JSON = "progress.json"


@dataclass(frozen=True)
class EndToEndRun:
    """A pipeline run in which each stage writes to its own subdirectory of ``output``."""

    spark: SparkSession
    export_root: str
    output: str
    learner: Learner = LEARNERS[PREFERRED_LEARNER]

    def finished_stages(self) -> list[str]:
        """Return the stages whose outputs are complete and up to date."""
        return read_json(self.spark, self.output, PROGRESS_JSON) or []

    def run(self) -> DataFrame:
        """Resume the pipeline from the first unfinished stage and return the ``summary``."""
        for stage in STAGES[len(self.finished_stages()) :]:
            self.run_stage(stage)
        return self.summary()

    def run_stage(self, stage: str) -> None:
        """Run or rerun a single stage and mark downstream stages as unfinished."""
        if stage not in STAGES:
            raise InvalidInputError(
                f"Unknown stage '{stage}'; choose from {', '.join(STAGES)}."
            )
        upstream_stages = STAGES[: STAGES.index(stage)]
        self._require_finished(upstream_stages)
        write_json(self.spark, upstream_stages, self.output, PROGRESS_JSON)
        {"normalise": self._normalise, "train": self._train, "explain": self._explain}[
            stage
        ](f"{self.output}/{stage}")
        write_json(self.spark, [*upstream_stages, stage], self.output, PROGRESS_JSON)

    def summary(self) -> DataFrame:
        """Return the post counts, test F1 score and most important feature for each platform."""
        self._require_finished(STAGES)
        read_parquet = self.spark.read.parquet
        confusion_df = read_parquet(f"{self.output}/train/confusion_by_platform")
        top_features_df = read_parquet(
            f"{self.output}/explain/importance_by_platform"
        ).filter(col("importance_rank") == 1)
        platforms_df = read_parquet(f"{self.output}/normalise/platform_summary").join(
            top_features_df, "platform"
        )
        return platforms_df.join(confusion_df, "platform", "left").select(
            "platform",
            "n_posts",
            "n_high",
            coalesce(metrics.confusion_total(), lit(0)).alias("n_test"),
            when(
                metrics.confusion_total() > metrics.SMALL_GROUP_THRESHOLD, metrics.f1()
            ).alias("test_f1"),
            col("feature").alias("top_feature"),
            col("mean_abs_shap").alias("top_mean_abs_shap"),
        )

    def _normalise(self, stage_dir: str) -> None:
        normalise_files(self.spark, self.export_root, stage_dir)

    def _train(self, stage_dir: str) -> None:
        features_df = assign_split(build_feature_table(self._posts()))
        model = fit_model(select_train_split(features_df), self.learner)
        save_fitted(self.spark, model, stage_dir)
        scores_df = materialise(
            model.score(select_test_split(features_df)).select(
                "platform", LABEL_COLUMN, "p_high"
            )
        )
        write_table(
            metrics.compute_confusion_counts(scores_df, ["platform"]),
            stage_dir,
            "confusion_by_platform",
        )
        write_json(
            self.spark,
            metrics.compute_classification_metrics(scores_df).first().asDict(),
            stage_dir,
            "test_metrics.json",
        )

    def _explain(self, stage_dir: str) -> None:
        model = load_model(self.spark, f"{self.output}/train/{MODEL_FOLDER}")
        shap_df = materialise(
            explain_posts(self._posts(), model).select(
                "platform", *map(shap, model.features)
            )
        )
        publish_importance(compute_feature_importance(shap_df), stage_dir)
        write_table(
            compute_feature_importance(shap_df, ["platform"]),
            stage_dir,
            "importance_by_platform",
        )

    def _posts(self) -> DataFrame:
        return read_labelled_posts(self.spark, f"{self.output}/normalise/{POSTS_CSV}")

    def _require_finished(self, stages: tuple[str, ...]) -> None:
        pending_stages = stages[len(self.finished_stages()) :]
        if pending_stages:
            raise MissingInputError(
                f"Stage '{pending_stages[0]}' has not finished in {self.output}; run it first."
            )
