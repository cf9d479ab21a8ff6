"""Incident risk: chance of an incident of a service within the next 30 minutes.

Features per (service, minute) are event counts of the preceding minutes
(errors, alerts, deploys, all events); the label says whether an incident of
the same service opens within the following ``horizon`` minutes.  Both are
built by exploding per-minute counts over the minutes they describe and
summing per (service, minute): the work is proportional to the number of
active minutes, and a busy service is spread like any other key.  A logistic
regression from Spark ML is trained on earlier days and scored on the most
recent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dims import with_canonical_dims

FEATURES = ("errors_15m", "alerts_15m", "deploys_15m", "events_15m", "errors_now", "events_now")


def _spread(per_min: DataFrame, first: int, last: int, names: dict[str, str]) -> DataFrame:
    """Sums over minutes ``t + first .. t + last`` as features of minute ``t``; ``names`` maps columns to features."""
    offsets = F.sequence(F.lit(first), F.lit(last))
    shifted = per_min.select("service", "t", *names, F.explode(offsets).alias("__k"))
    # A count at minute u contributes to minute u - k for every offset k.
    target = F.col("t") - F.make_dt_interval(mins=F.col("__k"))
    return shifted.groupBy("service", target.alias("t")).agg(*[F.sum(c).alias(name) for c, name in names.items()])


def risk_features(parsed: DataFrame, aliases: DataFrame, lookback: int = 15, horizon: int = 30) -> DataFrame:
    """(service, t, features..., label) for every minute with events of a service."""
    by_type = F.lower(F.col("event_type")).isin("alert", "incident")
    dimmed = with_canonical_dims(parsed, aliases)
    per_min = dimmed.groupBy("service", F.date_trunc("minute", "ts_event").alias("t")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(by_type).alias("alerts"),
        F.count_if(F.col("event_type") == "deploy").alias("deploys"),
        F.count_if((F.col("event_type") == "incident") & (F.col("op") == "c")).alias("incidents"),
    ).persist()
    base = per_min.select("service", "t", F.col("errors").alias("errors_now"), F.col("events").alias("events_now"))
    earlier = _spread(per_min, -lookback, -1, {c: f"{c}_15m" for c in ("errors", "alerts", "deploys", "events")})
    label = _spread(per_min, 1, horizon, {"incidents": "__inc"})
    out = base.join(earlier, ["service", "t"], "left").join(label, ["service", "t"], "left")
    return out.select("service", "t", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES],
                      (F.coalesce(F.col("__inc"), F.lit(0)) > 0).cast("double").alias("label"))


def incident_risk_model(features: DataFrame, split_at: Column, max_iter: int = 50):
    """Train on rows before ``split_at``; return (model, scored held-out rows)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler, StandardScaler
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    assembled = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])
    train = features.filter(F.col("t") < split_at)
    test = features.filter(F.col("t") >= split_at)
    model = assembled.fit(train)
    scored = model.transform(test).select(
        "service", "t", "label", vector_to_array("probability")[1].alias("p_incident"))
    return model, scored
