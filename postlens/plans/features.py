"""Queries that profile, split and encode the archive of labelled posts."""

from pyspark.sql import DataFrame, SparkSession

from postlens.errors import TooLargeError
from postlens.models.drafts import add_draft_features
from postlens.models.encoding_tables import (
    encode_with_table,
    fit_encoding_table,
    with_fill_values,
)
from postlens.models.preprocessor import (
    Preprocessor,
    compute_category_coverage,
    impute_nulls,
    fit_imputation_values,
)
from postlens.models.store import load_preprocessor
from postlens.operators import sampling
from postlens.operators.features import build_feature_table
from postlens.operators.profiles import class_profile
from postlens.operators.requests import select_valid_drafts
from postlens.plans.drafts import validate_requests
from postlens.schema import FEATURES, KEY_COLUMN, LABEL_COLUMN, STORED_FEATURES
from postlens.sources.tables import read_table
from postlens.storage import new_scratch_path, write_table

SAMPLE_SIZE = 3_000


def read_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled posts used to train and explain models."""
    return read_table(spark, data_dir, "labelled_posts")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and class balance per platform and for the whole archive."""
    return class_profile(read_post_archive(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 model features and the label for each post."""
    return build_feature_table(read_post_archive(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to the training or test set with a stratified 80/20 split."""
    return sampling.assign_split(
        read_post_archive(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to the training or test set, and each training post to a cross-validation fold."""
    return sampling.assign_folds(
        read_post_archive(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN)
    )


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 3,000 posts and flag the first post of each class."""
    sample = sampling.draw_sample(
        read_post_archive(spark, data_dir).select(KEY_COLUMN, "platform", LABEL_COLUMN),
        SAMPLE_SIZE,
    )
    return sample.withColumn(
        "is_exemplar", sampling.is_first_of_class(sample, "draw_no")
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each stored feature column with its mode or exact median."""
    posts = read_post_archive(spark, data_dir).select(KEY_COLUMN, *STORED_FEATURES)
    return impute_nulls(posts, fit_imputation_values(posts, STORED_FEATURES))


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit category codes, imputation values and scaling statistics on the whole archive and return the saved table."""
    posts = engineer_features(spark, data_dir)
    encodings = with_fill_values(fit_encoding_table(posts), posts)
    saved_encodings = write_table(
        encodings, new_scratch_path(spark, "preprocessor"), "encodings"
    )
    return saved_encodings.select(
        "feature", "code", "category", "is_mode", "median_value", "center", "spread"
    )


def preprocess_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training and test posts using statistics fitted on the training set only.

    Falls back to an equivalent join when there are too many categories for a single expression.
    """
    posts = sampling.assign_split(engineer_features(spark, data_dir))
    train_posts = sampling.select_train_split(posts)
    try:
        encoded = Preprocessor.fit(train_posts).transform(posts)
    except TooLargeError:
        encoded = encode_with_table(posts, fit_encoding_table(train_posts))
    return encoded.select(KEY_COLUMN, LABEL_COLUMN, "split", *FEATURES)


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as the 20 numeric features that the stored models expect."""
    return (
        load_preprocessor(spark, data_dir)
        .transform(engineer_features(spark, data_dir))
        .drop(LABEL_COLUMN)
    )


def encode_draft_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the categories of valid drafts to their training codes, using -1 for unseen categories."""
    drafts = add_draft_features(select_valid_drafts(validate_requests(spark, data_dir)))
    coverage = compute_category_coverage(drafts, engineer_features(spark, data_dir))
    return coverage.withColumnsRenamed({"n_new": "n_drafts", "n_training": "n_posts"})
