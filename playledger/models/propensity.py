"""Predict each user's probability of churning or upgrading in the next four weeks.

A logistic regression is trained on past four-week periods, each labelled with the next period's outcome and
weighted by recency, then applied to the latest four weeks. No data from the cutoff onward leaks into a score.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import has_user_and_time, is_play
from playledger.functions.times import timestamp_literal, seconds_between
from playledger.session import materialize
from playledger.sources.warehouse import Warehouse

PERIOD = timedelta(days=28)
# Weight of a training example relative to one from the following period.
RECENCY_DECAY = 0.5

_COUNTED_PAGES = ("Plans", "Checkout", "Error", "Help", "Like")
# Added to a user's event count to avoid inflated page rates for users with few events.
_RATE_SMOOTHING = 20
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class PropensityTarget:
    """A prediction target, defined by SQL expressions over the output of ``aggregate_activity``.

    Attributes:
        audience: Filter for the users to score, evaluated on the period before the cutoff.
        features: Feature expressions, evaluated on that same period.
        outcome: Label expression, evaluated on the next period; all activity columns are null for inactive users.
    """

    name: str
    audience: str
    features: tuple[str, ...]
    outcome: str


@dataclass(frozen=True)
class Model:
    """A fitted logistic regression, which is scored as a plain column expression."""

    intercept: float
    weights: dict[str, float]


CHURN = PropensityTarget(
    "churn",
    audience="true",
    features=(
        "log1p(n_events)",
        "log(active_days)",
        "idle_days",
        "error_rate",
        "help_rate",
        "like_rate",
        "paid_share",
    ),
    outcome="n_events IS NULL",
)
UPGRADE = PropensityTarget(
    "upgrade",
    audience="last_level = 'free'",
    features=(
        "log(active_days)",
        "idle_days",
        "log1p(n_plays)",
        "log1p(plans_views)",
        "log1p(checkout_views)",
        "plans_rate",
        "paid_share",
    ),
    outcome="coalesce(paid_share, 0) > 0",
)


def aggregate_activity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate activity by user and ``period``: 0 starts at the cutoff, and -1, -2, ... cover all prior history.

    This is the only scan of the events. The result is materialized for training, scoring and evaluation.
    """
    day_offset = F.floor(
        seconds_between(timestamp_literal(cutoff), F.col("ts"))
        / timedelta(days=1).total_seconds()
    ).cast("int")
    user_events = events.filter(
        has_user_and_time() & (F.col("ts") < timestamp_literal(cutoff + PERIOD))
    )
    user_events = user_events.withColumns(
        {
            "period": F.floor(day_offset / PERIOD.days),
            "day": F.pmod(day_offset, F.lit(PERIOD.days)),
        }
    )
    counts = user_events.groupBy("userid", "period").agg(
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
        F.expr("bit_count(bit_or(shiftleft(1L, day))) AS active_days"),
        F.expr(f"{PERIOD.days - 1} - max(day) AS idle_days"),
        F.expr("count_if(level = 'paid') / count(*) AS paid_share"),
        F.expr("max(struct(ts, id, level)).level AS last_level"),
        *(
            F.expr(f"count_if(page = '{page}') AS {page.lower()}_views")
            for page in _COUNTED_PAGES
        ),
    )
    rates = (
        f"{page}_views / (n_events + {_RATE_SMOOTHING}) AS {page}_rate"
        for page in map(str.lower, _COUNTED_PAGES)
    )
    return materialize(counts.selectExpr("*", *rates))


def train(warehouse: Warehouse, target: PropensityTarget, activity: DataFrame) -> Model:
    """Fit a model on the pre-cutoff output of ``aggregate_activity`` and save it as the target's current model."""
    features = array_to_vector(
        F.expr(f"CAST(array({', '.join(target.features)}) AS array<double>)")
    )
    audience = activity.filter("period < -1").filter(target.audience)
    examples = with_outcome(
        target,
        audience.select("userid", "period", features.alias("features")),
        activity,
    )
    examples = examples.selectExpr(
        "features",
        "double(outcome) AS label",
        f"pow({RECENCY_DECAY}, -2 - period) AS weight",
    )
    # One low-weight example per class keeps the fit well defined when there is little or no history.
    prior = warehouse.spark.range(2, numPartitions=1).select(
        array_to_vector(F.lit([0.0] * len(target.features))),
        F.col("id").cast("double"),
        F.lit(_PRIOR_WEIGHT),
    )
    training_data = examples.union(prior)
    fitted = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    ).fit(materialize(training_data))

    model = Model(
        fitted.intercept,
        dict(zip(target.features, fitted.coefficients.toArray().tolist())),
    )
    warehouse.journal(f"model_{target.name}").add(asdict(model))
    return model


def load_model(warehouse: Warehouse, target: PropensityTarget) -> Model:
    """Load the latest model that ``train`` saved for the target."""
    entry = warehouse.journal(f"model_{target.name}").latest()[1]
    if entry is None or tuple(entry["weights"]) != target.features:
        raise LookupError(
            f"No {target.name} model with these features is stored; train one first."
        )
    return Model(**entry)


def score(
    warehouse: Warehouse, target: PropensityTarget, activity: DataFrame
) -> DataFrame:
    """Score the target's audience at the cutoff with the saved model.

    Returns ``userid``, ``period``, ``n_recent`` (event count) and ``chance`` (predicted probability).
    """
    model = load_model(warehouse, target)
    log_odds = sum(
        (F.expr(feature) * model.weights[feature] for feature in target.features),
        F.lit(model.intercept),
    )
    audience = activity.filter("period = -1").filter(target.audience)
    probability = 1 / (1 + F.exp(-log_odds))
    return audience.select(
        "userid",
        "period",
        F.col("n_events").alias("n_recent"),
        probability.alias("chance"),
    )


def with_outcome(
    target: PropensityTarget, users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Label each (``userid``, ``period``) row with ``outcome``: whether the target occurred in the next period."""
    shifted = users.select(
        "userid",
        F.expr("period + 1 AS period"),
        F.struct(*users.columns).alias("known"),
    )
    return shifted.join(activity, ["userid", "period"], "left").select(
        "known.*", F.expr(target.outcome).alias("outcome")
    )
