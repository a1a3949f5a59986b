"""Save and load models as plain tables, which any Spark or SQL user can inspect.

A model directory contains ``model_features.parquet`` (the preprocessor) and ``model_nodes.parquet`` (the trees of
one or more named models that share it). The ``model.json`` manifest records the model type; if it is missing, the
model is loaded as a tree ensemble that outputs log-odds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postlens.errors import InvalidInputError, MissingInputError
from postlens.frames import collect_bounded, require_columns, create_small_frame
from postlens.models.classifiers import LinearClassifier, TreeClassifier
from postlens.models.model import EngagementModel
from postlens.models.node_tables import NODE_SCHEMA, nodes_from_trees, trees_from_nodes
from postlens.models.preprocessor import MAX_FEATURES, Preprocessor
from postlens.models.training_set import compute_column_means
from postlens.models.trees import Tree
from postlens.sources.tables import read_parquet
from postlens.storage import exists, read_json, write_json, write_table

FEATURES_TABLE = "model_features.parquet"
NODES_TABLE = "model_nodes.parquet"
MANIFEST = "model.json"

# The full model uses all features. The draft model excludes views so that it can score drafts.
FULL_MODEL = "full"
DRAFT_MODEL = "draft"

MAX_MODELS = 100


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, model_dir: str
) -> DataFrame:
    """Save a standalone preprocessor, overwriting any existing one, and return the saved table."""
    return write_table(
        preprocessor.to_table(spark).coalesce(1), model_dir, FEATURES_TABLE
    )


def load_preprocessor(spark: SparkSession, model_dir: str) -> Preprocessor:
    """Load the preprocessor from ``model_dir``, whether it was saved standalone or with a model."""
    return Preprocessor.from_table(_read_feature_table(spark, model_dir))


def save_model(
    spark: SparkSession,
    model: EngagementModel,
    model_dir: str,
    model_name: str = FULL_MODEL,
) -> None:
    """Save a model and its preprocessor, overwriting any existing model. An interrupted save cannot be loaded."""
    write_json(spark, None, model_dir, MANIFEST)
    save_preprocessor(spark, model.preprocessor, model_dir)
    classifier = model.classifier
    if isinstance(classifier, LinearClassifier):
        nodes, manifest = create_small_frame(spark, [], NODE_SCHEMA), {
            "kind": "linear",
            **vars(classifier),
        }
    else:
        nodes = nodes_from_trees(spark, classifier.trees)
        manifest = {"kind": "trees", "in_log_odds": classifier.in_log_odds}
    write_table(
        nodes.withColumn("model_name", lit(model_name)).coalesce(1),
        model_dir,
        NODES_TABLE,
    )
    write_json(spark, {"name": model_name, **manifest}, model_dir, MANIFEST)


def load_model(
    spark: SparkSession, model_dir: str, model_name: str = FULL_MODEL
) -> EngagementModel:
    """Load the named model from ``model_dir`` without refitting."""
    default_manifest = {"name": model_name, "kind": "trees", "in_log_odds": True}
    manifest = (
        read_json(spark, model_dir, MANIFEST)
        if exists(spark, f"{model_dir}/{MANIFEST}")
        else default_manifest
    )
    if manifest is None or manifest["name"] != model_name:
        raise _missing_model_error(model_dir, model_name)
    preprocessor = load_preprocessor(spark, model_dir)
    if manifest["kind"] == "linear":
        classifier = LinearClassifier(
            tuple(manifest["weights"]), manifest["intercept"], tuple(manifest["means"])
        )
        return EngagementModel(preprocessor, classifier)
    trees = tuple(load_trees(spark, model_dir, model_name).values())
    if max(tree.feature.max() for tree in trees) >= len(preprocessor.features):
        raise InvalidInputError(
            f"Model '{model_name}' in {model_dir} tests a feature that its preprocessor lacks."
        )
    return EngagementModel(preprocessor, TreeClassifier(trees, manifest["in_log_odds"]))


def load_trees(spark: SparkSession, model_dir: str, model_name: str) -> dict[int, Tree]:
    """Load the named model's trees, keyed by tree number."""
    trees = trees_from_nodes(
        _read_node_table(spark, model_dir).filter(col("model_name") == model_name)
    )
    if not trees:
        raise _missing_model_error(model_dir, model_name)
    return trees


def list_tree_models(spark: SparkSession, model_dir: str) -> list[str]:
    """Return the sorted names of all tree models in ``model_dir``."""
    names = collect_bounded(
        _read_node_table(spark, model_dir).select("model_name").distinct(),
        MAX_MODELS,
        "stored models",
    )
    return sorted(names["model_name"].to_pylist())


def load_linear_weights(
    spark: SparkSession, model_dir: str, background: DataFrame
) -> EngagementModel:
    """Load a linear model from the ``linear_weight`` column of the preprocessor table.

    This format stores no intercept or means, so margins are centred on the feature means of ``background``.
    """
    table = _read_feature_table(spark, model_dir)
    require_columns(table, ["linear_weight"], "preprocessor table")
    preprocessor = Preprocessor.from_table(table)
    weights = (
        collect_bounded(table, MAX_FEATURES, "features")
        .sort_by("feature_idx")["linear_weight"]
        .to_pylist()
    )
    means = compute_column_means(
        preprocessor.transform(background), preprocessor.features
    )
    intercept = -sum(weight * mean for weight, mean in zip(weights, means))
    return EngagementModel(
        preprocessor, LinearClassifier(tuple(weights), intercept, means)
    )


def _read_feature_table(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_parquet(
        spark, f"{model_dir}/{FEATURES_TABLE}", "saved model or preprocessor"
    )


def _read_node_table(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_parquet(spark, f"{model_dir}/{NODES_TABLE}", "saved model")


def _missing_model_error(model_dir: str, model_name: str) -> MissingInputError:
    return MissingInputError(
        f"No complete saved model named '{model_name}' in {model_dir}. Train one first."
    )
