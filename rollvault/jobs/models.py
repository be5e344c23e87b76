"""Jobs that train and apply models."""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.models import (
    classifier,
    failing_grades,
    role_decisions,
    unusual_access,
    usage_clusters,
)
from rollvault.plans import usage
from rollvault.session import run_concurrently
from rollvault.sources.scratch import materialize
from rollvault.sources.store import Store, TableFiles, open_store, retrying


def _score_and_publish_model(
    store: Store,
    name: str,
    examples: DataFrame,
    fit: Callable[[DataFrame], PipelineModel],
    cutoff: date,
    retrain: bool,
) -> DataFrame:
    """Score the holdout examples, and publish the model and its metrics in ``<name>_quality``."""
    examples = materialize(examples)
    train_df = examples.where("training")
    # Avoid data leakage: a model with a different cutoff may have been trained on the current holdout rows.
    can_reuse_model = (
        not retrain and store.progress.get(f"{name}_cutoff") == cutoff.isoformat()
    )
    saved_model_path = store.progress[f"{name}_model"] if can_reuse_model else None
    model = PipelineModel.load(saved_model_path) if saved_model_path else fit(train_df)
    scored = classifier.score(model, examples.where("NOT training"))

    def save_model() -> str:
        if saved_model_path:
            return saved_model_path
        path = store.new_path(f"{name}_model")
        model.save(path)
        return path

    def stage_metrics() -> TableFiles:
        return store.stage(
            f"{name}_quality", classifier.evaluate_predictions(scored, train_df)
        )

    model_path, metrics = run_concurrently(store.spark, [save_model, stage_metrics])
    progress = {f"{name}_model": model_path, f"{name}_cutoff": cutoff.isoformat()}
    store.publish({f"{name}_quality": metrics}, progress=progress)
    return scored


@retrying
def predict_failing_grades(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    cutoff: date,
    retrain: bool = False,
) -> DataFrame:
    """Train a course failure risk model on grades entered before ``cutoff``, and score the later ones.

    The model is saved in the store and reused by later runs with the same cutoff unless ``retrain`` is set.
    """
    store = open_store(spark, data_dir, store_dir)
    examples = failing_grades.build_examples(store, key, cutoff)
    scored = _score_and_publish_model(
        store, "failing_grades", examples, failing_grades.fit, cutoff, retrain
    )
    return scored.selectExpr(
        "student_id", "course_id", "label AS failed", "chance AS risk"
    )


@retrying
def predict_role_decisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date,
    retrain: bool = False,
) -> DataFrame:
    """Train on decided role requests dated before ``cutoff``, and predict the approval probability of the rest.

    The model is saved in the store and reused by later runs with the same cutoff unless ``retrain`` is set.
    """
    store = open_store(spark, data_dir, store_dir)
    examples = role_decisions.examples(store["role_requests"], cutoff)
    scored = _score_and_publish_model(
        store, "role_decisions", examples, role_decisions.fit, cutoff, retrain
    )
    return scored.selectExpr("request_id", "status", "chance AS approval_chance")


@retrying
def cluster_account_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    clusters: int = 5,
    min_calls: int = 10,
) -> DataFrame:
    """Cluster accounts by the operations they request, to compare actual usage with their assigned roles.

    Publishes each cluster's mean profile as ``usage_clusters`` and its role counts as ``usage_cluster_roles``.
    """
    store = open_store(spark, data_dir, store_dir)
    assignments = usage_clusters.assign_clusters(
        materialize(usage.operation_shares(store, min_calls)), clusters
    )
    store.publish(
        {
            "usage_clusters": usage_clusters.compute_mean_profiles(assignments),
            "usage_cluster_roles": usage_clusters.count_roles_per_cluster(assignments),
        }
    )
    return assignments.select("user_id", "role", "calls", "cluster_id")


@retrying
def score_unusual_access(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Rank all account-days by anomaly score to detect scraping, probing or session hijacking.

    Publishes each role's baseline activity as ``access_baselines``.
    """
    store = open_store(spark, data_dir, store_dir)
    activity = materialize(usage.daily_activity(store, key))
    baselines = store.save(
        "access_baselines", unusual_access.compute_role_baselines(activity)
    )
    return unusual_access.rank_anomalous_days(activity, baselines).orderBy("rank")
