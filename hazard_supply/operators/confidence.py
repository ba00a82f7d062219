"""How far the risk report can be trusted: chances by alert certainty, and a backtest on past retrievals."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.operators import exposure, history, risk
from hazard_supply.operators.ordering import running_totals

# Chance that an alert comes true, by its certainty text; any other text has an even chance.
CHANCES = {"Observed": 1.0, "Likely": 0.75, "Possible": 0.25, "Unlikely": 0.0}
EVEN = 0.5
_RANKS = range(1, 5)  # severity ranks that add to a score


def county_rank_chances(active: DataFrame) -> DataFrame:
    """Per county, ``reach_1`` to ``reach_4``: the chance that an alert of that rank or higher comes true.

    An alert counts once per county, with its greatest rank and chance.  The
    alerts are counted by rank and chance and the counts become powers, so the
    result depends neither on the order of rows nor on how they are spread.
    """
    chance = F.coalesce(F.create_map(*[F.lit(x) for x in chain(*CHANCES.items())])[F.col("certainty")], F.lit(EVEN))
    alerts = active.groupBy("county_fips", "alert_id").agg(F.max("severity_rank").alias("rank"), F.max(chance).alias("chance"))
    levels = sorted({EVEN, *CHANCES.values()} - {0.0})
    counts = alerts.groupBy("county_fips").agg(*[
        F.count(F.when((F.col("rank") >= r) & (F.col("chance") == p), 1)).alias(f"n{r}_{i}") for r in _RANKS for i, p in enumerate(levels)])

    def none_comes_true(r: int) -> Column:
        return reduce(lambda a, b: a * b, [F.pow(F.lit(1 - p), F.col(f"n{r}_{i}")) for i, p in enumerate(levels)])

    return counts.select("county_fips", *[(1 - none_comes_true(r)).alias(f"reach_{r}") for r in _RANKS])


def risk_uncertainty(facilities: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    """Expected risk score of each facility, and its chances of being MEDIUM or HIGH, and of being HIGH.

    Alerts in force at ``as_of`` come true independently of one another, with a
    chance that follows from their certainty; the greatest rank among those that
    do sets the score.  Scores rise with the rank, so a band's chance is that of
    the lowest rank which reaches it.
    """
    reached = facilities.join(county_rank_chances(exposure.active_alerts(alerts, as_of)), "county_fips", "left").na.fill(
        0.0, [f"reach_{r}" for r in _RANKS])
    days, safety = risk.days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units")), F.col("safety_stock_days")

    def chance_of(points: int) -> Column:
        by_rank = F.when(risk.raw_score(days, safety, F.lit(0)) >= points, 1.0)
        for r in _RANKS:
            by_rank = by_rank.when(risk.raw_score(days, safety, F.lit(r)) >= points, F.col(f"reach_{r}"))
        return by_rank.otherwise(0.0)

    expected_rank = reduce(lambda a, b: a + b, [F.col(f"reach_{r}") for r in _RANKS])
    return reached.select("facility_id", "county_fips", risk.raw_score(days, safety, expected_rank).alias("expected_score"),
                          chance_of(30).alias("medium_or_high"), chance_of(60).alias("high"))


def risk_backtest(facilities: DataFrame, alerts: DataFrame, days: int = 7) -> DataFrame:
    """Per past retrieval, how many facilities had each pair of band shown and highest band within ``days``.

    A county's shown rank comes from the alerts of that retrieval, its reached
    rank is the greatest one shown from then until ``days`` times 24 hours later.  Retrievals
    without that much history after them are left out.

    A retrieval that shows rank r lifts the reached rank of all instants in the
    days before it.  These spans, merged per county and rank, are swept once with
    running totals; where a county shows a rank itself, its facilities move from
    'nothing shown' to that rank at this one instant.  So work grows with
    what was shown, not with instants x counties.
    """
    # Facilities of a county with the same band at each rank count as one.
    shortfall = risk.shortfall_points(risk.days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units")), F.col("safety_stock_days"))
    bands = F.array(*[risk.risk_band(F.coalesce(shortfall, F.lit(0.0)) + risk.weather_points(F.lit(r))) for r in range(5)])
    profile = facilities.select("county_fips", bands.alias("bands")).groupBy("county_fips", "bands").agg(F.count(F.lit(1)).alias("n"))

    span = days * 86_400_000_000
    last = F.unix_micros(exposure.latest_retrieval(alerts))
    shown = (history.self_active(alerts).groupBy("county_fips", F.unix_micros("retrieved_at").alias("at"))
             .agg(F.max("severity_rank").alias("shown")).where("shown > 0"))
    ahead = Window.partitionBy("county_fips").orderBy("at").rangeBetween(0, span)
    shown = shown.withColumn("reached", F.max("shown").over(ahead)).checkpoint()
    spans = history.merge_intervals(
        shown.select("county_fips", F.explode(F.sequence(F.lit(1), F.col("shown"))).alias("rank"),
                     F.timestamp_micros(F.col("at") - span).alias("start"), F.timestamp_micros("at").alias("end")), ["county_fips", "rank"])

    def moves(at: Column, phase: int, before: tuple, after: tuple, sign: int = 1) -> list[Column]:
        """Facilities leave one pair of bands for another; a pair is given by the ranks shown and reached."""
        return [F.struct(F.concat_ws(" ", *[F.get("bands", r) for r in pair]).alias("pair"), at.alias("at"),
                         F.lit(phase).alias("phase"), (F.col("n") * n).alias("moved")) for pair, n in ((before, -sign), (after, sign))]

    none, rank = F.lit(0), F.col("rank")
    # Both ends belong to a span, so it starts before an instant at its start and ends after one at its end.
    swept = spans.join(profile, "county_fips").select(F.inline(F.array(
        *moves(F.unix_micros("start"), 0, (none, rank - 1), (none, rank)), *moves(F.unix_micros("end"), 2, (none, rank - 1), (none, rank), -1))))
    swept = swept.groupBy("pair", "at", "phase").agg(F.sum("moved").alias("moved"))
    at_once = shown.join(profile, "county_fips").select(F.inline(F.array(
        *moves(F.col("at"), 1, (none, F.col("reached")), (F.col("shown"), F.col("reached")))))).groupBy("pair", "at").agg(F.sum("moved").alias("here"))

    names = ["LOW", "MEDIUM", "HIGH"]
    pairs = F.array(*[F.lit(f"{a} {b}") for i, a in enumerate(names) for b in names[i:]])
    instants = (alerts.select(F.unix_micros("retrieved_at").alias("at")).distinct().where(F.col("at") + span <= last)
                .select(F.explode(pairs).alias("pair"), "at", F.lit(1).alias("phase"), F.lit(0).cast("long").alias("moved")))
    totals = running_totals(swept.unionByName(instants), "pair", [F.col("at"), F.col("phase")], {"lifted": "moved"}).where("phase = 1")
    calm = profile.groupBy(F.concat_ws(" ", F.get("bands", 0), F.get("bands", 0)).alias("pair")).agg(F.sum("n").alias("calm"))
    count = F.col("lifted") + F.coalesce("here", F.lit(0)) + F.coalesce("calm", F.lit(0))
    return (totals.join(at_once, ["pair", "at"], "left").join(calm, "pair", "left")
            .select(F.timestamp_micros("at").alias("retrieved_at"), F.split("pair", " ")[0].alias("shown_band"),
                    F.split("pair", " ")[1].alias("reached_band"), count.cast("long").alias("facilities")).where("facilities > 0"))
