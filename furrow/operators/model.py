"""Next-hour moisture model and sensor anomaly scores.

The model predicts a zone's window mean one hour ahead from the current mean,
the rain forecast and the time of day, with Spark ML's distributed linear
regression.  It is fitted on the earlier part of the training period and
checked against persistence (tomorrow looks like today) on the later part;
if it does not beat persistence there, persistence is used.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["current_avg", "rain", "hour_sin", "hour_cos"]


def next_hour_pairs(windows: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Pairs (window at T, same zone's window at T + horizon); both must exist."""
    later = windows.select("zone_id", (F.col("tick") - F.make_dt_interval(secs=F.lit(horizon_seconds))).alias("tick"),
                           F.col("avg_soil_moisture_percent").alias("actual_avg"))
    hour = (F.hour("tick") + F.minute("tick") / 60.0) * (2 * math.pi / 24)
    return (windows.join(later, ["zone_id", "tick"])
            .select("zone_id", "tick", F.col("avg_soil_moisture_percent").alias("current_avg"),
                    "rain_probability_percent", F.col("rain_probability_percent").cast("double").alias("rain"),
                    F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"), "actual_avg"))


def _rmse(df: DataFrame, pred: str) -> float:
    r = df.agg(F.sqrt(F.avg((F.col(pred) - F.col("actual_avg")) ** 2)).alias("e")).first()["e"]
    return float("inf") if r is None else float(r)


def _fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="actual_avg", regParam=0.01, elasticNetParam=0.0)
    return assembler, lr.fit(assembler.transform(train))


def predict_next_hour(pairs: DataFrame, train_before, score_from, score_to,
                      min_pairs: int = len(FEATURES) + 1) -> DataFrame:
    """Fit on pairs with tick before ``train_before``; score ticks in [score_from, score_to].

    Fewer than ``min_pairs`` pairs leave the regression undetermined, and persistence is used."""
    train = pairs.filter(F.col("tick") < F.lit(train_before).cast("timestamp"))
    bounds = train.agg(F.min(F.unix_micros("tick")).alias("lo"), F.max(F.unix_micros("tick")).alias("hi")).first()
    scored = pairs.filter(F.col("tick").between(F.lit(score_from).cast("timestamp"),
                                               F.lit(score_to).cast("timestamp")))
    use_model = False
    if bounds["lo"] is not None:
        cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) * 3 // 4
        fit_part = train.filter(F.unix_micros("tick") < cut)
        check_part = train.filter(F.unix_micros("tick") >= cut)
        if fit_part.limit(min_pairs).count() == min_pairs and check_part.limit(1).count() > 0:
            assembler, model = _fit(fit_part)
            checked = model.transform(assembler.transform(check_part))
            use_model = _rmse(checked, "prediction") <= _rmse(check_part, "current_avg")
    if use_model:
        assembler, model = _fit(train)
        out = model.transform(assembler.transform(scored)).withColumn(
            "predicted_avg", F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.col("current_avg"))
            .otherwise(F.col("prediction")))
    else:
        out = scored.withColumn("predicted_avg", F.col("current_avg"))
    return out.select("zone_id", "tick", "current_avg", "rain_probability_percent", "actual_avg", "predicted_avg")


def forecast_error(predicted: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Per zone and day predicted for: the errors of the model, and those of assuming no change."""
    model, same = (F.col(c) - F.col("actual_avg") for c in ("predicted_avg", "current_avg"))
    day = F.to_date(F.col("tick") + F.make_dt_interval(secs=F.lit(horizon_seconds)))
    errors = predicted.select("zone_id", day.alias("day"), model.alias("model"), same.alias("same")).groupBy("zone_id", "day").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("model").alias("model_bias"),
        *[measure.alias(f"{name}_{kind}") for name, c in (("model", "model"), ("persistence", "same"))
          for kind, measure in (("mae", F.avg(F.abs(c))), ("rmse", F.sqrt(F.avg(F.col(c) * F.col(c)))))])
    # Where all errors of a day are equal, rounding alone could turn the order of the three measures.
    mae = F.greatest("model_mae", F.abs("model_bias"))
    return errors.select("zone_id", "day", "pairs", "model_bias", mae.alias("model_mae"),
                         F.greatest("model_rmse", mae).alias("model_rmse"), "persistence_mae",
                         F.greatest("persistence_rmse", "persistence_mae").alias("persistence_rmse"))


def sensor_anomaly_scores(accepted: DataFrame, min_readings: int = 3, min_hours: int = 3) -> DataFrame:
    """Per sensor: stuck, biased/drifting and noisy behaviour relative to its zone.

    * ``stuck_ratio``: share of the sensor's readings equal to its most
      frequent value, from ``min_readings`` readings on;
    * ``bias``: mean deviation from the hourly mean of the zone's other
      sensors, ``noise``: standard deviation of that deviation,
      ``drift_per_hour``: its slope over time, from ``min_hours`` hours on;
    * ``score``: the largest of the three, each scaled to a 0..1 range, and
      ``flag`` names the dominant fault.

    What cannot be computed is null: a sensor alone in its zone has no bias.
    With no score at all the flag is UNKNOWN.  Readings are summed per sensor
    and hour first, so no join or window sees single readings.
    """
    moisture, n = F.col("soil_moisture_percent"), F.col("n")
    r = accepted.select("sensor_id", "zone_id", "soil_moisture_percent", F.date_trunc("hour", "received_at").alias("hour"))
    hourly = r.groupBy("zone_id", "hour", "sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(moisture).alias("mean"), F.var_pop(moisture).alias("variance"))
    zone = hourly.groupBy("zone_id", "hour").agg(F.sum("n").alias("zone_n"), F.sum(n * F.col("mean")).alias("zone_total"))
    others = (F.col("zone_total") - n * F.col("mean")) / (F.col("zone_n") - n)
    dev = hourly.join(zone, ["zone_id", "hour"]).withColumn(
        "dev", F.when(F.col("zone_n") > n, F.col("mean") - others))
    per_sensor = dev.groupBy("sensor_id").agg(
        F.sum("n").alias("readings"),
        F.max_by("zone_id", F.struct("hour", "zone_id")).alias("zone_id"),
        F.sum(F.when(F.col("dev").isNotNull(), n)).alias("compared"),
        (F.sum(n * F.col("dev")) / F.sum(F.when(F.col("dev").isNotNull(), n))).alias("bias"),
        F.sum(n * (F.col("variance") + F.col("dev") ** 2)).alias("squares"),
        F.when(F.count("dev") >= min_hours, F.regr_slope("dev", F.unix_seconds("hour") / 3600.0)).alias("drift_per_hour"))
    modes = (r.groupBy("sensor_id", "soil_moisture_percent").agg(F.count(F.lit(1)).alias("c"))
             .groupBy("sensor_id").agg(F.max("c").alias("mode_count")))
    rest = F.greatest(F.col("squares") - F.col("compared") * F.col("bias") ** 2, F.lit(0.0))
    s = per_sensor.join(modes, "sensor_id").select(
        "sensor_id", "zone_id", "readings",
        F.when(F.col("readings") >= min_readings, F.col("mode_count") / F.col("readings")).alias("stuck_ratio"),
        "bias", "drift_per_hour",
        F.when(F.col("compared") > 1, F.sqrt(rest / (F.col("compared") - 1))).alias("noise"))

    def scaled(value, full):
        return F.when(value.isNotNull(), F.least(F.lit(1.0), value / F.lit(full)))

    stuck = F.col("stuck_ratio")
    drift = scaled(F.abs("bias") + F.coalesce(F.abs("drift_per_hour"), F.lit(0.0)), 20.0)
    score = F.greatest(stuck, drift, scaled(F.col("noise"), 15.0))
    flag = (F.when(score.isNull(), F.lit("UNKNOWN")).when(score < 0.5, F.lit("OK")).when(score == stuck, F.lit("STUCK"))
            .when(score == drift, F.lit("DRIFTING")).otherwise(F.lit("NOISY")))
    return s.select("*", score.alias("score"), flag.alias("flag"))
