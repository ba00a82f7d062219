"""How the risk report moves: with time, with new retrievals, and with its own weights."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazard_supply.functions.numbers import round_half_away
from hazard_supply.operators import exposure, risk
from hazard_supply.schemas import WEATHER_COLUMNS

_DAY = 86_400_000_000  # microseconds
_YEAR_10000 = 253_402_300_800_000_000  # microseconds since 1970


def days_until_short(on_hand: Column, demand: Column, safety: Column) -> Column:
    """Whole days until the rounded cover is below the safety target; null if it never is.

    Cover falls by one a day, so the day lies within one of the unrounded
    difference; the days around it are tried with the rounding of the report.
    """
    about = F.floor(on_hand / demand - safety)
    tried = F.sequence(F.greatest(about - 1, F.lit(0)), F.greatest(about + 2, F.lit(0)))

    def is_short(n: Column) -> Column:
        return risk.days_of_supply(F.greatest(on_hand - n * demand, F.lit(0)), demand) < safety

    return F.get(F.filter(tried, is_short), 0)


def cover_forecast(facilities: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    """Per facility, the UTC date its cover falls below target, and its county's alerts at that instant.

    The instant is ``as_of`` plus whole days.  Each county's distinct days, at
    most one per day of the calendar, meet its alerts in one row; alerts
    that end before ``as_of`` can't matter and are left out first.
    """
    start = F.unix_micros(exposure.as_of_column(alerts, as_of))
    days = days_until_short(F.col("on_hand_units").cast("long"), F.col("daily_demand_units").cast("long"), F.col("safety_stock_days"))
    due = facilities.select("facility_id", "county_fips", days.alias("day"), start.alias("_start"))
    in_calendar = F.col("day") < F.ceil((F.lit(_YEAR_10000) - F.col("_start")) / _DAY)
    due = due.select("facility_id", "county_fips", F.when(in_calendar, F.col("_start") + F.col("day") * _DAY).alias("at"))

    instants = due.where("at IS NOT NULL").groupBy("county_fips").agg(F.collect_set("at").alias("instants"))
    ahead = alerts.where(F.col("expires_at").isNull() | (F.unix_micros("expires_at") >= start)).select(
        "county_fips", "alert_id", "event", "severity", "severity_rank", F.unix_micros("effective_at").alias("_from"),
        F.unix_micros("expires_at").alias("_to")).distinct()
    met = F.filter("instants", lambda at: exposure.in_force(F.col("_from"), F.col("_to"), at))
    active = ahead.join(instants, "county_fips").withColumn("at", F.explode(met))
    weather = exposure.county_weather(active, ("county_fips", "at"))

    known = F.col("at").isNotNull()
    none = {"active_alert_count": F.lit(0).cast("long"), "highest_severity_rank": F.lit(0), "highest_severity": F.lit("None"), "active_events": F.lit("None")}
    return due.join(weather, ["county_fips", "at"], "left").select(
        "facility_id", "county_fips", F.to_date(F.timestamp_micros("at")).alias("below_on"),
        *[F.when(known, F.coalesce(c, none[c])).alias(c) for c in WEATHER_COLUMNS])


def report_changes(facilities: DataFrame, alerts: DataFrame, as_of=None, since=None) -> DataFrame:
    """Facilities whose risk score differs between two instants, with band and severity at both.

    ``since`` defaults to the last retrieval before ``as_of``; without one there
    are no rows.  Only a county's highest severity moves scores, so one pass over
    the alerts finds it at both instants, and only facilities in counties where
    it differs are scored.
    """
    after = exposure.as_of_column(alerts, as_of)
    earlier = alerts.where(F.col("retrieved_at") < after)
    instants = {"before": exposure.as_of_column(earlier, since), "after": after}
    worst = F.struct((-F.col("severity_rank")).alias("neg_rank"), "severity")
    in_force = {name: exposure.in_force(F.col("effective_at"), F.col("expires_at"), at) for name, at in instants.items()}
    by_county = (alerts.where(in_force["before"] | in_force["after"]).where(instants["before"].isNotNull()).groupBy("county_fips")
                 .agg(*[F.min(F.when(now, worst)).alias(name) for name, now in in_force.items()]))
    rank = {name: F.coalesce(-F.col(name)["neg_rank"], F.lit(0)) for name in instants}
    moved = facilities.join(by_county.where(rank["before"] != rank["after"]), "county_fips")
    days = risk.days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units"))
    raw = {name: risk.raw_score(days, F.col("safety_stock_days"), rank[name]) for name in instants}
    return moved.select(
        "facility_id", "county_fips", *[round_half_away(raw[n], 1).alias(f"score_{n}") for n in instants],
        *[risk.risk_band(raw[n]).alias(f"band_{n}") for n in instants],
        *[F.coalesce(F.col(n)["severity"], F.lit("None")).alias(f"severity_{n}") for n in instants]).where("score_before != score_after")


def sensitivity(scored: DataFrame, supply_points: list[int], demand_factors: list[float]) -> DataFrame:
    """Facilities per risk band, and how many change band, for each pair of supply points and demand factor.

    ``scored`` is the facility risk report.  Cover counts up to ``supply_points``
    and weather the rest of 100; daily demand is multiplied by the factor.  All
    pairs are tried on a facility's row, so the report is computed once.
    """
    pairs = json.dumps([{"supply_points": p, "demand_factor": f} for p in supply_points for f in demand_factors])
    grid = F.from_json(F.lit(pairs), "array<struct<supply_points: int, demand_factor: double>>")
    points, safety = F.col("supply_points").cast("double"), F.col("safety_stock_days")
    tried = scored.select("on_hand_units", "daily_demand_units", "safety_stock_days", "highest_severity_rank", "risk_band", F.inline(grid))
    days = risk.days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units") * F.col("demand_factor"))
    shortfall = F.least(points, F.greatest(F.lit(0.0), F.try_divide(safety - days, safety) * points))
    raw = shortfall + F.col("highest_severity_rank") / F.lit(4.0) * (F.lit(100.0) - points)
    banded = tried.select("supply_points", "demand_factor", "risk_band", risk.risk_band(raw).alias("band"))
    counts = banded.groupBy("supply_points", "demand_factor").agg(
        *[F.count(F.when(F.col("band") == band.upper(), 1)).alias(band) for band in ("low", "medium", "high")],
        F.count(F.when(F.col("band") != F.col("risk_band"), 1)).alias("changed"))
    all_pairs = scored.sparkSession.range(1).select(F.inline(grid))
    return all_pairs.join(counts, ["supply_points", "demand_factor"], "left").na.fill(0)
