"""Training, scoring and evaluation of binary classifiers. The target is a boolean ``label`` column."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def fit(
    examples: DataFrame,
    featurizers: Sequence[Transformer],
    feature_defaults: Mapping[str, Column],
    l2_penalty: float,
) -> PipelineModel:
    """Fit a logistic regression on the columns named in ``feature_defaults``.

    One pseudo-example with the default values is added per class, as in Laplace smoothing, so an empty or
    single-class training set still gives a usable model. ``l2_penalty`` is divided by the number of examples,
    so regularization weakens as the training set grows.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).withColumns(
        {**feature_defaults, "label": F.col("id") == 1}
    )
    columns = [*feature_defaults, F.col("label").cast("double")]
    training = examples.select(columns).union(prior.select(columns))
    regression = LogisticRegression(
        regParam=l2_penalty / training.count(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return Pipeline(stages=[*featurizers, regression]).fit(training)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``chance``, the predicted probability of the positive class."""
    probability = vector_to_array(F.col("probability"))[1].alias("chance")
    return model.transform(examples).select(*examples.columns, probability)


def evaluate_predictions(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row of metrics for labeled predictions, with the training positive rate as the baseline."""
    label = F.col("label").cast("double")
    labeled = predictions.where(F.col("label").isNotNull()).select("chance", label)
    auc = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(labeled)
    return labeled.withColumn("training_rate", training.agg(F.avg(label)).scalar()).agg(
        F.count("*").alias("examples"),
        F.count_if(label == 1).alias("positives"),
        F.when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        F.avg((F.col("chance") - label) ** 2).alias("mean_squared_error"),
        F.avg((F.col("training_rate") - label) ** 2).alias("baseline_squared_error"),
    )
