"""Learned models over booking state: cancellation propensity and price anomalies.

Both train with Spark MLlib on the booking state derived from raw events, so
training and scoring are distributed like the rest of the mart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import bookings
from tarmac.plans.refine import clean_events
from tarmac.sources.store import materialize

# A robust z-score beyond this marks an anomalous amount.
ANOMALY_Z = 3.5
# Scales a median absolute deviation to a standard deviation for normal data.
MAD_TO_SIGMA = 1.4826


def booking_features(clean: DataFrame) -> DataFrame:
    """One row per fact-eligible booking: its current state plus history features.

    ``lead_days`` is the time from the booking's first event to departure.
    """
    history = clean.groupBy("booking_id").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max(
            F.struct(
                *[F.col(c) for c in bookings.STATE_ORDER],
                *[F.col(c) for c in clean.columns if c not in bookings.STATE_ORDER],
            )
        ).alias("w"),
    )
    state = history.select(
        "booking_id",
        "first_event_at",
        F.col("w.event_type").alias("event_type"),
        F.col("w.flight_number").alias("flight_number"),
        F.col("w.departure_airport").alias("departure_airport"),
        F.col("w.arrival_airport").alias("arrival_airport"),
        F.col("w.departure_date").alias("departure_date"),
        F.col("w.passenger_count").alias("passenger_count"),
        F.col("w.amount").alias("amount"),
        F.when(F.length(F.col("w.booking_channel")) > 0, F.col("w.booking_channel"))
        .otherwise(F.lit("(none)"))
        .alias("booking_channel"),
    ).filter(F.col("flight_number").isNotNull())
    return state.select(
        "*",
        bookings.route().alias("route"),
        F.datediff("departure_date", F.to_date("first_event_at")).cast("double").alias("lead_days"),
        F.log(F.col("passenger_count").cast("double")).alias("log_passengers"),
    )


def first_known_features(clean: DataFrame) -> DataFrame:
    """One row per fact-eligible booking: what its first event told, and its outcome so far.

    Every feature stems from the booking's earliest event that is no cancellation, so
    nothing that happened later can enter a score. Bookings known only by cancellations
    have no such features and are left out; none of them is active. ``departed``
    compares the current departure date with the latest business time of all events.
    """
    known = [
        "event_type", "booking_channel", "departure_airport", "arrival_airport", "departure_date",
        "passenger_count", "amount",
    ]
    order = [F.col(c) for c in bookings.STATE_ORDER]
    ends = clean.groupBy("booking_id").agg(
        F.min(F.when(F.col("event_type") != bookings.CANCELLED, F.struct(*order, *known))).alias("f"),
        F.max(F.struct(*order, *known, "flight_number")).alias("w"),
    )
    as_of = clean.select(F.to_date(F.max("event_timestamp"))).scalar()
    eligible = ends.filter(F.col("f").isNotNull() & F.col("w.flight_number").isNotNull())
    return eligible.select(
        "booking_id",
        F.coalesce("f.booking_channel", F.lit("")).alias("first_channel"),
        bookings.route("f.departure_airport", "f.arrival_airport").alias("first_route"),
        F.datediff("f.departure_date", F.to_date("f.event_timestamp")).cast("double").alias("lead_days"),
        F.log1p(F.col("f.amount").cast("double")).alias("log_amount"),
        F.col("f.passenger_count").cast("double").alias("first_passengers"),
        (F.col("w.event_type") == bookings.CANCELLED).cast("double").alias("cancelled"),
        (F.col("w.departure_date") < as_of).alias("departed"),
        F.col("w.departure_date").alias("departure_date"),
        bookings.route("w.departure_airport", "w.arrival_airport").alias("route"),
        F.col("w.booking_channel").alias("booking_channel"),
        F.col("w.passenger_count").alias("passenger_count"),
        F.col("w.amount").alias("amount"),
    )


def cancellation_model(hashed_features: int = 4096) -> Pipeline:
    """Logistic regression on hashed features, of one size however many channels there are."""
    hasher = FeatureHasher(
        inputCols=["first_channel", "first_route", "lead_days", "log_amount", "first_passengers"],
        outputCol="features",
        numFeatures=hashed_features,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="cancelled", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hasher, lr])


def score_cancellations(features: DataFrame) -> DataFrame:
    """Train on departed bookings; score active bookings still to depart."""
    model = cancellation_model().fit(features.filter("departed"))
    scored = model.transform(features.filter("not departed and cancelled = 0"))
    return scored.select(
        "booking_id",
        "departure_date",
        "route",
        "booking_channel",
        "passenger_count",
        "amount",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def cancellation_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each active booking still to depart gets cancelled."""
    return score_cancellations(materialize(first_known_features(clean_events(spark, tables_dir))))


def flag_amount_anomalies(features: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Fit log price on route, passengers and lead time; flag large robust residuals.

    The residual scale is the median absolute deviation per route (global when a
    route has too little spread), both taken from mergeable quantile sketches.
    """
    priced = features.filter(F.col("amount") > 0).withColumn(
        "log_price", F.log(F.col("amount").cast("double"))
    )
    indexer = StringIndexer(inputCol="route", outputCol="route_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["route_ix"], outputCols=["route_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["route_vec", "log_passengers", "lead_days"], outputCol="features", handleInvalid="keep"
    )
    lr = LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.001)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(priced)
    fitted = model.transform(priced).withColumn("residual", F.col("log_price") - F.col("prediction"))
    spread = fitted.groupBy("route").agg(
        F.percentile_approx("residual", 0.5, 10_000).alias("med")
    )
    centred = fitted.join(spread, "route").withColumn("dev", F.abs(F.col("residual") - F.col("med")))
    route_mad = centred.groupBy("route").agg(F.percentile_approx("dev", 0.5, 10_000).alias("mad"))
    global_mad = centred.select(F.percentile_approx("dev", 0.5, 10_000)).scalar()
    scale = F.when(F.col("mad") > 1e-9, F.col("mad")).otherwise(global_mad) * MAD_TO_SIGMA
    signed = F.signum(F.col("residual") - F.col("med"))
    scored = centred.join(route_mad, "route").withColumn("robust_z", F.col("dev") / scale * signed)
    return scored.select(
        "booking_id",
        "route",
        "passenger_count",
        "lead_days",
        "amount",
        F.round(F.exp("prediction"), 2).alias("expected_amount"),
        "robust_z",
        (F.abs(F.col("robust_z")) > z_limit).alias("is_anomaly"),
    )


def amount_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current booking amounts scored against a learned model of normal prices."""
    return flag_amount_anomalies(materialize(booking_features(clean_events(spark, tables_dir))))
