"""Score a batch of draft requests."""

from pyspark.sql import DataFrame

from postlens.frames import spread
from postlens.models.drafts import build_responses
from postlens.models.store import DRAFT_MODEL, load_model
from postlens.operators.requests import (
    REQUEST_KEY,
    select_rejected_requests,
    select_valid_drafts,
    validate_and_deduplicate,
)
from postlens.storage import materialise, write_table


def score_drafts(
    requests_df: DataFrame,
    model_dir: str,
    output_dir: str,
    model_name: str = DRAFT_MODEL,
) -> DataFrame:
    """Write one JSON line per valid request to ``responses``, and invalid requests with their errors to ``quarantine``.

    Returns the responses read back from the output directory.
    """
    spark = requests_df.sparkSession
    model = load_model(spark, model_dir, model_name)
    validated_df = materialise(
        validate_and_deduplicate(spread(requests_df, REQUEST_KEY))
    )
    write_table(select_rejected_requests(validated_df), output_dir, "quarantine")
    responses_df = build_responses(select_valid_drafts(validated_df), model)
    responses_df.write.json(f"{output_dir}/responses", mode="overwrite")
    return spark.read.json(f"{output_dir}/responses", responses_df.schema)
