"""Supply cover, risk score, classification and report order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.functions.numbers import round_half_away
from hazard_supply.operators import exposure
from hazard_supply.operators.ordering import global_position, send_if_few
from hazard_supply.schemas import FACILITY_COLUMNS, FACILITY_RISK_COLUMNS


def days_of_supply(on_hand: Column, demand: Column) -> Column:
    """Stock over daily demand, rounded to two places (scaled rounding)."""
    return round_half_away(on_hand.cast("double") / demand.cast("double"), 2)


def shortfall_points(days: Column, safety: Column) -> Column:
    """Up to 60 points for cover below the safety target; 0 when the target is 0."""
    raw = F.try_divide(safety - days, safety) * F.lit(60.0)
    return F.least(F.lit(60.0), F.greatest(F.lit(0.0), raw))


def weather_points(rank: Column) -> Column:
    """Up to 40 points for the highest active severity rank (0..4)."""
    return rank.cast("double") / F.lit(4.0) * F.lit(40.0)


def raw_score(days: Column, safety: Column, rank: Column) -> Column:
    return shortfall_points(days, safety) + weather_points(rank)


def supply_status(days: Column, safety: Column) -> Column:
    return (F.when(days < safety, "CRITICAL")
            .when(days < safety + F.lit(2.0), "WATCH")
            .otherwise("STABLE"))


def risk_band(raw: Column) -> Column:
    """Band from the unrounded score: HIGH >= 60, MEDIUM >= 30, else LOW."""
    return F.when(raw >= 60, "HIGH").when(raw >= 30, "MEDIUM").otherwise("LOW")


def score(exposed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Add days_of_supply, supply_status, risk_score and risk_band to exposed facilities."""
    d = days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units"))
    out = exposed.withColumn("days_of_supply", d)
    raw = raw_score(F.col("days_of_supply"), F.col("safety_stock_days"), F.col("highest_severity_rank"))
    out = (out.withColumn("raw_score", raw)
           .withColumn("supply_status", supply_status(F.col("days_of_supply"), F.col("safety_stock_days")))
           .withColumn("risk_score", round_half_away(F.col("raw_score"), 1))
           .withColumn("risk_band", risk_band(F.col("raw_score"))))
    return out if keep_raw else out.drop("raw_score")


def facility_risk(facilities: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    """One scored row per facility at the evaluation instant (15 columns).

    Active rows are filtered, rolled up per county (partial aggregation
    first), left-joined to facilities and scored.  The aggregate-before-join
    shape keeps the join many-to-one.
    """
    return _scored(facilities, exposure.county_weather(exposure.active_alerts(alerts, as_of)))


def stored_weather_risk(facilities: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    """:func:`facility_risk` for jobs that write: the county weather is computed and stored first.

    Its number of counties is then known, and few of them, as real ones are, go
    to the facilities, which need no shuffle.
    """
    weather = exposure.county_weather(exposure.active_alerts(alerts, as_of)).checkpoint()
    return _scored(facilities, send_if_few(weather))


def _scored(facilities: DataFrame, weather: DataFrame) -> DataFrame:
    exposed = exposure.join_exposure(facilities.select(*FACILITY_COLUMNS), weather)
    return score(exposed).select(*FACILITY_RISK_COLUMNS)


def report_order() -> list[Column]:
    """Report order: rounded risk score descending, then facility id ascending."""
    return [F.col("risk_score").desc(), F.col("facility_id").asc()]


def rank_facilities(risk: DataFrame) -> DataFrame:
    """1-based report position of every facility, with no limit."""
    ranked = global_position(risk.select("facility_id", "risk_score"), report_order())
    return ranked.select("position", "facility_id", "risk_score")


def top_per_county(risk: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-risk facilities per county, in report order.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot county ships at most ``n`` rows per task.
    """
    w = Window.partitionBy("county_fips").orderBy(*report_order())
    return (risk.withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= n)
            .select("county_fips", "place", "facility_id", "risk_score", "risk_band"))
