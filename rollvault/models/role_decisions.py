"""Predict whether a role request is approved, from the current and requested roles and the reason text."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.times import truncate_to_day
from rollvault.models import classifier
from rollvault.policy import APPROVED, PENDING, REQUEST_STATUSES

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 1 << 14
_REG_PARAM = 5.0


def examples(role_requests: DataFrame, cutoff: date) -> DataFrame:
    """Build ``terms``, ``label`` (null if pending) and ``training`` for each request with a valid status."""
    status = F.col("status")
    reason_terms = F.array_distinct(
        F.regexp_extract_all(F.lower("reason"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    role_terms = F.array(
        F.concat(F.lit("from:"), "current_role"),
        F.concat(F.lit("to:"), "requested_role"),
        F.concat("current_role", F.lit(">"), "requested_role"),
    )
    return role_requests.where(status.isin(*REQUEST_STATUSES)).select(
        "request_id",
        "status",
        F.concat(role_terms, reason_terms).alias("terms"),
        F.when(status != PENDING, status == APPROVED).alias("label"),
        ((status != PENDING) & (truncate_to_day("request_date") < F.lit(cutoff))).alias(
            "training"
        ),
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the model on the training rows from :func:`examples`."""
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return classifier.fit(
        training, [hashing_tf], {"terms": F.array().cast("array<string>")}, _REG_PARAM
    )
