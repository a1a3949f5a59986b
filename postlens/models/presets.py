"""The five candidate classifiers for model selection. Ties go to the one listed first."""

from postlens.models.boosting import BoostedTrees
from postlens.models.forest import RandomForest
from postlens.models.logistic import LogisticLearner
from postlens.models.model import Learner

LOGISTIC = LogisticLearner(l2_penalty=1.0, max_iterations=1_000)

LEARNERS: dict[str, Learner] = {
    "logistic": LOGISTIC,
    "forest": RandomForest(trees=200, max_depth=12, min_leaf_rows=4),
    "boosted": BoostedTrees(trees=150, max_depth=5),
    "boosted_subsampled": BoostedTrees(
        trees=200, max_depth=6, row_share=0.8, feature_share=0.8
    ),
    "boosted_deep": BoostedTrees(
        trees=200, max_depth=8, max_leaves=63, feature_share=0.8
    ),
}

# Default learner for jobs that fit a single model without model selection.
PREFERRED_LEARNER = "boosted_deep"
