"""Anomaly detection: rank daily account activity by how far it exceeds the baseline for the account's role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.operators.ordering import number_rows
from rollvault.policy import ROLES

# The daily counts that indicate each misuse pattern.
PATTERNS = {
    "scraping": ("students_named",),
    "probing": ("denied_calls", "junk_arguments"),
    "stolen_session": ("stale_calls", "failed_sign_ins", "addresses"),
}
# These rise with every pattern, so they contribute to the score but not to the choice of pattern.
VOLUME_SIGNALS = ("calls", "night_calls")
SIGNALS = [
    *VOLUME_SIGNALS,
    *(name for signals in PATTERNS.values() for name in signals),
]

_OTHER_ROLES = "other"
# In a normal distribution this quantile lies one standard deviation above the median.
_UPPER_QUANTILE = 0.8413
# Prevents a single occurrence from scoring as extreme when a count is almost always zero.
_MIN_SPREAD = 0.5


def _peer_group() -> Column:
    return (
        F.when(F.col("role").isin(*ROLES), F.col("role"))
        .otherwise(_OTHER_ROLES)
        .alias("peer_group")
    )


def compute_role_baselines(activity: DataFrame) -> DataFrame:
    """Compute the median and spread of each log-transformed signal, per role.

    Both are based on quantiles, so they are robust to the outliers being detected.
    """
    quantiles = [
        F.percentile_approx(F.log1p(name), [0.5, _UPPER_QUANTILE]).alias(name)
        for name in SIGNALS
    ]
    summaries = {}
    for name in SIGNALS:
        median, upper = F.col(name)[0], F.col(name)[1]
        summaries[f"{name}_usual"] = median
        summaries[f"{name}_spread"] = F.greatest(upper - median, F.lit(_MIN_SPREAD))
    return (
        activity.groupBy(_peer_group())
        .agg(*quantiles)
        .withColumns(summaries)
        .drop(*SIGNALS)
    )


def rank_anomalous_days(activity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add an anomaly ``score``, the best-matching ``pattern`` (if any) and a ``rank`` by descending score."""

    def squared_excess(name: str) -> Column:
        z_score = (F.log1p(name) - F.col(f"{name}_usual")) / F.col(f"{name}_spread")
        return F.greatest(z_score, F.lit(0.0)) ** 2

    # Safe to broadcast: there is one baseline for each of the five roles and one for all others.
    account_days = activity.select("*", _peer_group()).join(
        F.broadcast(baselines), "peer_group"
    )
    account_days = account_days.withColumns(
        {name: sum(map(squared_excess, signals)) for name, signals in PATTERNS.items()}
    )
    pattern_scores = [
        F.struct(F.col(name).alias("excess"), F.lit(name).alias("name"))
        for name in PATTERNS
    ]
    top_pattern = F.greatest(*pattern_scores)
    scored = account_days.select(
        "user_id",
        "role",
        "day",
        *SIGNALS,
        F.round(F.sqrt(sum(map(squared_excess, SIGNALS))), 6).alias("score"),
        F.when(top_pattern["excess"] > 0, top_pattern["name"]).alias("pattern"),
    )
    return number_rows(scored, [F.desc("score"), "user_id", "day"], "rank").rows
