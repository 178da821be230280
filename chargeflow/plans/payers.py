"""Payers: groups of phones linked by shared accounts, the chance that a phone pays again, and impossible journeys."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.operators.components import connected_components
from chargeflow.plans.common import materialize
from chargeflow.plans.inputs import Inputs
from chargeflow.plans.payments import payment_instant

# Marks before the names of a graph's two kinds of nodes; phones sort before accounts.
PHONE, ACCOUNT = "0", "1"


def linked_phones(payments: DataFrame) -> DataFrame:
    """The group of each phone in ``payments`` (phone, openid), joined by shared accounts however far apart.

    Phones and accounts are the nodes of one graph, linked where a phone paid
    under an account, so pairs of phones are never listed.  A group's
    smallest node is its smallest phone.
    """
    links = payments.where("phone is not null and openid is not null").select(
        F.concat(F.lit(PHONE), "phone").alias("a"), F.concat(F.lit(ACCOUNT), "openid").alias("b")).distinct()
    nodes = materialize(connected_components(links).withColumn("is_phone", F.col("node").startswith(PHONE)))
    sizes = nodes.groupBy("component").agg(F.count_if("is_phone").alias("phone_count"),
                                           F.count_if(~F.col("is_phone")).alias("openid_count"))
    return nodes.where("is_phone").join(sizes, "component").select(
        F.substr("node", F.lit(2)).alias("phone"), F.substr("component", F.lit(2)).alias("group_phone"),
        "phone_count", "openid_count")


def linked_payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paying phone with the group it belongs to and that group's size."""
    return linked_phones(Inputs(spark, data_dir).payments())


LESSONS = 2  # earlier windows that the return model learns from
FEATURES = ["payment_rate", "day_rate", "recent", "recency", "age"]


def payer_features(days: DataFrame, cutoff: str, window: int) -> DataFrame:
    """How often and how recently each phone paid before ``cutoff``, from ``days`` (phone, day, payments).

    Numbers are set against the length of the history, so that a model learned
    from a shorter history holds for a longer one.
    """
    ago = F.coalesce(F.datediff(F.lit(cutoff).cast("date"), F.col("day").try_cast("date")), F.lit(window))
    history = days.where(F.col("day") < cutoff).withColumn("ago", ago)
    span = float(history.agg(F.max("ago")).first()[0] or 1)
    g = history.groupBy("phone").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.col("ago") <= window, F.col("payments")).otherwise(0)).alias("recent"),
        F.min("ago").alias("last"), F.max("ago").alias("first"))
    return g.select("phone", F.log(F.col("payments") / span).alias("payment_rate"), F.log(F.col("days") / span).alias("day_rate"),
                    F.log1p("recent").alias("recent"), F.log1p("last").alias("recency"), (F.col("first") / span).alias("age"))


def return_probabilities(payments: DataFrame, cutoff: str, window: int = 30) -> DataFrame:
    """The chance that each phone pays in the ``window`` days from ``cutoff``, from its payments before.

    The model learns from earlier windows of the same length: which phones paid in
    them, given what was known when they began.  If there are no phones to
    learn from, or all did the same, every phone gets the share that returned.
    """
    days = materialize(payments.where(F.col("phone").isNotNull() & (F.col("day") < cutoff))
                       .groupBy("phone", "day").agg(F.count(F.lit(1)).alias("payments")))

    def lesson(number: int) -> DataFrame:
        begin, end = ((dt.date.fromisoformat(cutoff) - dt.timedelta(days=window * n)).isoformat() for n in (number, number - 1))
        returned = days.where((F.col("day") >= begin) & (F.col("day") < end)).select("phone", F.lit(1.0).alias("label"))
        return payer_features(days, begin, window).join(returned.distinct(), "phone", "left").fillna(0.0, ["label"])

    past = materialize(reduce(DataFrame.unionByName, map(lesson, range(1, LESSONS + 1))))
    now = payer_features(days, cutoff, window)
    known, came = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if came in (0, known):
        return now.select("phone", F.lit((came + 1) / (known + 2)).alias("return_probability"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(assembler.transform(past))
    return model.transform(assembler.transform(now)).select("phone", vector_to_array("probability")[1].alias("return_probability"))


def payer_return_model(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-01") -> DataFrame:
    """Every phone that paid before ``cutoff`` with its chance to pay again within 30 days."""
    return return_probabilities(Inputs(spark, data_dir).payments(), cutoff)


EARTH_RADIUS_KM = 6371


def great_circle_km(a: Column, b: Column) -> Column:
    """The distance between two places, structs with lat and log (longitude) in degrees."""
    def half_chord(field: str) -> Column:
        return F.pow(F.sin(F.radians(a[field] - b[field]) / 2), 2)

    h = half_chord("lat") + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half_chord("log")
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def impossible_journeys(payments: DataFrame, max_speed: float, min_distance: float) -> DataFrame:
    """Payments too far from the same phone's previous one to be reached at ``max_speed`` km/h.

    Payments without phone, place or exact time are left out.  Each day of a
    phone is compared on its own, led by the last payment of its day before,
    so a phone with very many payments is spread over its days.
    """
    seen = payments.select("topic", "phone", F.struct(payment_instant(F.col("date_text")).alias("ts"),
                                                      "partition", "offset", "lat", "log").alias("at"))
    seen = materialize(seen.where("phone is not null and at.ts is not null and at.lat between -90 and 90 "
                                  "and at.log between -180 and 180").withColumn("day", F.to_date("at.ts")))
    last = seen.groupBy("phone", "day").agg(F.max("at").alias("at"))
    by_day = Window.partitionBy("phone").orderBy("day")  # one row for each day of a phone
    led = last.select("phone", F.lead("day").over(by_day).alias("day"), "at").where("day is not null")
    day = Window.partitionBy("phone", "day").orderBy("at")
    pairs = (seen.withColumn("led", F.lit(False)).unionByName(led.withColumn("led", F.lit(True)), allowMissingColumns=True)
             .withColumn("before", F.lag("at").over(day)).where(~F.col("led") & F.col("before").isNotNull()))
    hours = (F.unix_micros("at.ts") - F.unix_micros("before.ts")) / 3.6e9
    found = pairs.withColumn("distance_km", great_circle_km(F.col("at"), F.col("before")))
    return found.where((F.col("distance_km") >= min_distance) & (F.col("distance_km") > max_speed * hours)).select(
        "topic", "at.partition", "at.offset", "phone", F.col("before.ts").alias("previous_time"),
        F.col("at.ts").alias("payment_time"), "distance_km")


def payer_travel_alerts(spark: SparkSession, data_dir: str, max_speed: float = 900, min_distance: float = 10) -> DataFrame:
    """Payments that the phone's owner could not have travelled to in time, a sign of a stolen or shared number."""
    return impossible_journeys(Inputs(spark, data_dir).payments(), max_speed, min_distance)
