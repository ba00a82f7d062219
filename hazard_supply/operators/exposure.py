"""Which alerts are in force at an instant, rolled up per county and joined to facilities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AsOf = "Column | dt.datetime | str | None"


def latest_retrieval(alerts: DataFrame) -> Column:
    """Greatest ``retrieved_at`` of the alert rows, as a scalar subquery."""
    return alerts.agg(F.max("retrieved_at")).scalar()


def as_of_column(alerts: DataFrame, as_of=None) -> Column:
    """The evaluation instant: the given one, else the latest retrieval.

    The evaluation instant is always data (a retrieval time), never the wall
    clock, so a rerun over the same rows gives the same answer.
    """
    if as_of is None:
        return latest_retrieval(alerts)
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of)


def in_force(effective: Column, expires: Column, instant: Column) -> Column:
    """Point-in-interval test; both ends inclusive, a NULL end unbounded."""
    return ((effective.isNull() | (effective <= instant))
            & (expires.isNull() | (expires >= instant)))


def active_alerts(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alert-county rows in force at ``as_of``, unchanged, repeats kept."""
    instant = as_of_column(alerts, as_of)
    return alerts.where(in_force(F.col("effective_at"), F.col("expires_at"), instant))


def attach_as_of(alerts: DataFrame, as_of=None) -> DataFrame:
    """Every alert row with the run's evaluation instant attached."""
    instant = as_of_column(alerts, as_of)
    return alerts.select("alert_id", "county_fips", "retrieved_at", instant.alias("as_of"))


def weather_aggregates(count: Column) -> list[Column]:
    """The four county weather measures over a group of active alert rows.

    * ``count``: how distinct alerts are counted (repeated rows and codes count once)
    * highest severity rank
    * severity text at that rank; ties (only possible at rank 0) go to the
      smallest text, so the answer does not depend on partitioning
    * distinct event names in code-point order joined with '; '

    The sets collected are the distinct event names and (rank, severity)
    pairs in force in one county, which are few however many alerts there are.  All aggregates run hash-based with map-side
    partial aggregation, so a hot county is combined before the shuffle.
    """
    pairs = F.collect_set(F.struct((-F.col("severity_rank")).alias("neg_rank"),
                                   F.col("severity").alias("severity")))
    return [
        count.alias("active_alert_count"),
        F.max("severity_rank").alias("highest_severity_rank"),
        F.array_min(pairs)["severity"].alias("highest_severity"),
        F.array_join(F.array_sort(F.collect_set("event")), "; ").alias("active_events"),
    ]


def county_weather(active: DataFrame, keys: tuple[str, ...] = ("county_fips",)) -> DataFrame:
    """Per county (and any extra keys), the four weather measures of active rows."""
    return active.groupBy(*keys).agg(*weather_aggregates(F.count_distinct("alert_id")))


def county_alert_count(active: DataFrame) -> DataFrame:
    return active.groupBy("county_fips").agg(F.count_distinct("alert_id").alias("active_alert_count"))


def county_max_rank(active: DataFrame) -> DataFrame:
    return active.groupBy("county_fips").agg(F.max("severity_rank").alias("highest_severity_rank"))


def county_top_severity(active: DataFrame) -> DataFrame:
    pairs = F.collect_set(F.struct((-F.col("severity_rank")).alias("neg_rank"),
                                   F.col("severity").alias("severity")))
    return active.groupBy("county_fips").agg(F.array_min(pairs)["severity"].alias("highest_severity"))


def county_event_list(active: DataFrame) -> DataFrame:
    return active.groupBy("county_fips").agg(
        F.array_join(F.array_sort(F.collect_set("event")), "; ").alias("active_events"))


def join_exposure(facilities: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join facilities to county weather on the exact county text.

    Every facility appears once; unmatched facilities get count 0, rank 0 and
    the word 'None' for severity and events.  The weather side has at most one
    row per county, so the join never multiplies facilities; Spark picks a
    broadcast at run time only when the measured weather side is small.
    """
    w = weather.select("county_fips", "active_alert_count", "highest_severity_rank",
                       "highest_severity", "active_events")
    joined = facilities.join(w, "county_fips", "left")
    return joined.select(
        *[c for c in facilities.columns],
        F.coalesce("active_alert_count", F.lit(0).cast("long")).alias("active_alert_count"),
        F.coalesce("highest_severity_rank", F.lit(0)).alias("highest_severity_rank"),
        F.coalesce("highest_severity", F.lit("None")).alias("highest_severity"),
        F.coalesce("active_events", F.lit("None")).alias("active_events"),
    )
