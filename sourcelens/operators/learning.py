"""Learned scores over users: retention propensity, source classification, behaviour segments.

Features are Spark aggregates per user; models are Spark MLlib estimators, so
training and scoring run distributed. Held-out users are chosen by a hash of
their contact_id, which is independent of every label.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcelens.operators.kpis import MAIN_CATEGORIES
from sourcelens.operators.model import UNKNOWN_SOURCE, ExportModel, signup_flagged_counts
from sourcelens.session import stored

log = logging.getLogger(__name__)

HOLDOUT_SEED = 29


@dataclass
class LearnedResult:
    """Per-user output plus held-out quality figures."""

    rows: DataFrame
    metrics: dict[str, float] = field(default_factory=dict)


def holdout(contact: str | Column = "contact_id", seed: int = HOLDOUT_SEED) -> Column:
    """True for the held-out fifth of users (a hash of the ID, independent of labels)."""
    col = F.col(contact) if isinstance(contact, str) else contact
    return F.pmod(F.xxhash64(col, F.lit(seed)), F.lit(5)) == 0


def _log1p(c: str) -> Column:
    return F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double"))


def first_week_features(model: ExportModel, days: int = 7) -> DataFrame:
    """Per user with a signup time: activity in rows before signup + ``days`` (earlier rows included)."""
    events = model.event_rows.where(F.col("contact_id").isNotNull() & F.col("event_created_at").isNotNull())
    flagged = signup_flagged_counts(
        events, model.contacts, ("event_created_at", "event_id", "event_category"), model.hot_contacts
    )
    horizon = F.col("contact_created_at") + F.make_dt_interval(F.lit(days))
    window = flagged.where(F.col("contact_created_at").isNotNull() & (F.col("event_created_at") < horizon))
    return window.groupBy("contact_id").agg(
        F.sum("rows").alias("week_rows"),
        F.count_distinct("event_id").alias("week_events"),
        F.size(F.collect_set(F.to_date("event_created_at"))).alias("week_days"),
        F.sum(F.when(F.col("event_created_at") < F.col("contact_created_at"), F.col("rows")).otherwise(0)).alias("pre_rows"),
        F.sum(F.when(F.col("is_after_acq"), F.col("rows")).otherwise(0)).alias("post_rows"),
        F.count_distinct("event_category").alias("week_categories"),
    )


def retention_propensity(model: ExportModel, seed: int = HOLDOUT_SEED) -> LearnedResult:
    """Score each user's chance of being retained from its first week; report held-out AUC."""
    users = model.known_users.where(F.col("contact_created_at").isNotNull()).select("contact_id", "utm_source", "retained")
    data = users.join(first_week_features(model), "contact_id", "left").select(
        "contact_id",
        "utm_source",
        "retained",
        F.col("retained").cast("double").alias("label"),
        *[_log1p(c).alias(c) for c in ("week_rows", "week_events", "pre_rows", "post_rows")],
        F.coalesce("week_days", F.lit(0)).cast("double").alias("week_days"),
        F.coalesce("week_categories", F.lit(0)).cast("double").alias("week_categories"),
        holdout(seed=seed).alias("_holdout"),
    )
    data = stored(data, "features")  # training reads them many times
    numeric = ["week_rows", "week_events", "pre_rows", "post_rows", "week_days", "week_categories"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="utm_source", outputCol="_src", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_src"], outputCols=["_src_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "_src_vec"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    fitted = pipeline.fit(data.where(~F.col("_holdout")))
    scored = fitted.transform(data).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.where(F.col("_holdout"))
    )
    log.info("retention propensity: held-out AUC %.4f", auc)
    return LearnedResult(scored.select("contact_id", "retained", "score"), {"heldout_auc": auc})


# Fields that name the source and may not be used to predict it, compared
# after removing case, spacing and underscores.
SOURCE_FIELDS = ("utmsource", "utmmedium", "utmcampaign")

ACTIVITY = ("events", "events_after", "event_days", *(f"cat_{c.lower()}" for c in MAIN_CATEGORIES))


def profile_features(model: ExportModel) -> DataFrame:
    """Per non-null contact: first country and job title, field count, category mix and activity.

    Only lines that don't state the source count. The export repeats an event on a line for each
    form field, so events are counted once each: their lines would show how many source fields there are.
    """
    squashed = F.regexp_replace(F.lower("field_title"), r"[\s_]+", "")
    lines = model.lines.where(F.col("contact_id").isNotNull() & ~F.coalesce(squashed.isin(*SOURCE_FIELDS), F.lit(False)))
    fields = lines.groupBy("contact_id").agg(
        F.min_by(F.lower("field_value"), F.when((F.col("field_title") == "country") & F.col("field_value").isNotNull(), F.col("row_order"))).alias("country"),
        F.min_by(F.lower("field_value"), F.when((F.col("field_title") == "job_title") & F.col("field_value").isNotNull(), F.col("row_order"))).alias("job_title"),
        F.count_distinct("field_title").alias("field_titles"),
    )
    events = (
        lines.where(F.col("event_id").isNotNull())
        .groupBy("contact_id", "event_id")
        .agg(
            F.min("event_created_at").alias("at"),
            F.min("event_category").alias("category"),
            F.max(F.col("event_created_at") >= F.col("contact_created_at")).alias("after"),
        )
    )
    activity = events.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("after").alias("events_after"),
        F.size(F.collect_set(F.to_date("at"))).alias("event_days"),
        *[F.count_if(F.col("category") == F.lit(c)).alias(f"cat_{c.lower()}") for c in MAIN_CATEGORIES],
    )
    return fields.join(activity, "contact_id", "left")


# Sources with a class of their own in the regression: the most frequent ones. The others share a class.
LARGE_SOURCES = 50


def unknown_source_classifier(model: ExportModel, seed: int = HOLDOUT_SEED, large: int = LARGE_SOURCES) -> LearnedResult:
    """Predict a source for 'unknown' users from behaviour and profile fields.

    There are more sources the more users there are, and a regression's every iteration costs users times
    classes. So the ``large`` most frequent sources get a class each, all others one class together, and
    naive Bayes, which learns in one pass, divides that class's probability among them. A user gets the
    most probable of all sources.

    Reports held-out accuracy and the majority-source baseline on a fifth of
    the attributed users.
    """
    numeric = [*ACTIVITY, "field_titles"]
    data = model.user_sources().join(profile_features(model), "contact_id", "left").select(
        "contact_id",
        "utm_source",
        F.coalesce("country", F.lit("none")).alias("country"),
        F.coalesce("job_title", F.lit("none")).alias("job_title"),
        *[_log1p(c).alias(c) for c in numeric],
        holdout(seed=seed).alias("_holdout"),
    )
    data = stored(data, "features")  # training reads them many times
    attributed = F.col("utm_source") != UNKNOWN_SOURCE
    train = data.where(attributed & ~F.col("_holdout"))
    # Sources are indexed apart from the features: users to score have none, and held-out ones may have a new one.
    # The most frequent source comes first.
    sources = StringIndexer(inputCol="utm_source", outputCol="source").fit(train)
    train = sources.transform(train).withColumn("label", F.least("source", F.lit(float(large))))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["country", "job_title"], outputCols=["_country", "_job"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_country", "_job"], outputCols=["_country_vec", "_job_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "_country_vec", "_job_vec"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.001, family="multinomial"),
        ]
    )
    fitted = pipeline.fit(train)
    chances = vector_to_array("probability")
    scored = fitted.transform(data).select("contact_id", "utm_source", "_holdout", "features", chances.alias("_chances"))
    scored = _most_probable(scored, fitted, train, len(sources.labels), large)
    names = F.array(*[F.lit(x) for x in sources.labels])
    scored = scored.withColumn("predicted_source", F.element_at(names, F.col("source") + 1))
    accuracy, baseline = (
        scored.where(attributed & F.col("_holdout"))
        .select(*[F.avg((F.col("utm_source") == guess).cast("double")) for guess in (F.col("predicted_source"), F.lit(sources.labels[0]))])
        .first()
    )
    log.info("source classifier: held-out accuracy %s, majority baseline %s", accuracy, baseline)
    rows = scored.where(~attributed).select("contact_id", "predicted_source", "confidence")
    return LearnedResult(rows, {"heldout_accuracy": accuracy or 0.0, "baseline_accuracy": baseline or 0.0})


def _most_probable(scored: DataFrame, fitted: PipelineModel, train: DataFrame, sources: int, large: int) -> DataFrame:
    """``source`` (its index) and ``confidence`` of each user, from the ``_chances`` of the regression's classes."""
    kept = ["contact_id", "utm_source", "_holdout"]
    best = F.array_max(F.slice("_chances", 1, large))
    own = scored.select(*kept, "features", "_chances", best.alias("confidence"))
    own = own.withColumn("source", (F.array_position("_chances", F.col("confidence")) - 1).cast("int"))
    if sources <= large:
        return own.select(*kept, "source", "confidence")
    # A source that shares the last class can win only where that class does.
    shared = F.col("_chances")[large]
    small = fitted.transform(train.where(F.col("source") >= large)).select("features", (F.col("source") - large).alias("label"))
    divided = NaiveBayes(predictionCol="_small", probabilityCol="_share", rawPredictionCol="_score").fit(small).transform(own.where(shared > F.col("confidence")))
    chance = shared * F.array_max(vector_to_array("_share"))
    wins = chance > F.col("confidence")
    source = F.when(wins, F.col("_small").cast("int") + large).otherwise(F.col("source"))
    settled = divided.select(*kept, source.alias("source"), F.greatest(chance, "confidence").alias("confidence"))
    return own.where(~(shared > F.col("confidence"))).select(*kept, "source", "confidence").unionByName(settled)


SEGMENTS = 4


def engagement_segments(model: ExportModel, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """k-means segments of users by activity, with each source's segment mix.

    Columns: utm_source, segment, users, share (of the source's users), and
    the segment's mean total_events, active days and engaged/retained shares.
    """
    users = model.known_users
    feats = ["total_events", "events_after_acq", "distinct_event_days"]
    data = users.select(
        "contact_id",
        "utm_source",
        *[_log1p(c).alias(f"_{c}") for c in feats],
        F.col("engaged").cast("double").alias("_engaged"),
        F.col("retained").cast("double").alias("_retained"),
        *feats,
        "engaged",
        "retained",
    )
    data = stored(data, "features")  # training reads them many times
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*[f"_{c}" for c in feats], "_engaged", "_retained"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            KMeans(k=k, seed=seed, predictionCol="segment"),
        ]
    )
    clustered = pipeline.fit(data).transform(data)
    profile = clustered.groupBy("segment").agg(
        F.avg("total_events").alias("segment_mean_events"),
        F.avg("distinct_event_days").alias("segment_mean_days"),
        F.avg(F.col("engaged").cast("double")).alias("segment_engaged_share"),
        F.avg(F.col("retained").cast("double")).alias("segment_retained_share"),
    )
    mix = clustered.groupBy("utm_source", "segment").agg(F.count(F.lit(1)).alias("users"))
    per_source = clustered.groupBy("utm_source").agg(F.count(F.lit(1)).alias("_source_users"))
    return (
        mix.join(per_source, "utm_source")
        .join(profile, "segment")
        .select(
            "utm_source",
            F.col("segment").cast("int").alias("segment"),
            "users",
            (F.col("users") / F.col("_source_users")).alias("share"),
            "segment_mean_events",
            "segment_mean_days",
            "segment_engaged_share",
            "segment_retained_share",
        )
    )
