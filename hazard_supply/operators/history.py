"""Analyses over the whole curated alert history (many retrievals)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.operators import exposure
from hazard_supply.operators.ordering import global_position, running_totals, send_if_few
from hazard_supply.operators.risk import risk_band, shortfall_points, days_of_supply, weather_points
from hazard_supply.schemas import ALERT_COLUMNS


def self_active(alerts: DataFrame) -> DataFrame:
    """Rows in force at their own retrieval instant."""
    return alerts.where(exposure.in_force(F.col("effective_at"), F.col("expires_at"), F.col("retrieved_at")))


def county_weather_history(alerts: DataFrame) -> DataFrame:
    """County weather per retrieval instant, from the rows of that retrieval active then.

    Grouped by (retrieved_at, county_fips) with mergeable partial aggregates,
    so the hot county is spread over as many groups as there are instants.
    """
    return exposure.county_weather(self_active(alerts), keys=("retrieved_at", "county_fips"))


def alert_lifecycle(alerts: DataFrame) -> DataFrame:
    """One record per alert: first and last retrieval, snapshots, counties, top rank.

    Rows are first reduced to one per (alert, retrieval instant), carrying
    that retrieval's greatest expiry and rank; the alert record then takes
    the expiry of its latest retrieval (``max_by`` over unique instants).
    Distinct counties come from a separate distinct (alert, county) count.
    Every step is a hash aggregate; no struct buffers, no row expansion.
    """
    per_retrieval = alerts.groupBy("alert_id", "retrieved_at").agg(
        F.max("expires_at").alias("e"), F.max("severity_rank").alias("r"))
    life = per_retrieval.groupBy("alert_id").agg(
        F.min("retrieved_at").alias("first_seen"),
        F.max("retrieved_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("r").alias("max_rank"),
        F.max_by("e", "retrieved_at").alias("last_expires"))
    counties = (alerts.select("alert_id", "county_fips").distinct()
                .groupBy("alert_id").agg(F.count(F.lit(1)).alias("counties")))
    return life.join(counties, "alert_id").select(
        "alert_id", "first_seen", "last_seen", "snapshots", "counties", "max_rank", "last_expires")


def lifecycle_aggregates() -> list[Column]:
    """The alert record as one aggregation, for incremental (streaming) state.

    Distinct retrievals and counties are kept as sets, which stay as small
    as one alert's lifetime; the latest expiry is the maximum of
    (retrieved_at, expires_at) pairs, where a NULL expiry sorts below any
    instant.
    """
    latest = F.max(F.struct(F.col("retrieved_at").alias("t"), F.col("expires_at").alias("e")))
    return [
        F.min("retrieved_at").alias("first_seen"),
        F.max("retrieved_at").alias("last_seen"),
        F.array_size(F.collect_set("retrieved_at")).cast("long").alias("snapshots"),
        F.array_size(F.collect_set("county_fips")).cast("long").alias("counties"),
        F.max("severity_rank").alias("max_rank"),
        latest["e"].alias("last_expires"),
    ]


def retrieval_instants(alerts: DataFrame) -> DataFrame:
    """Distinct retrieval instants with the one before and after each.

    Neighbours are found within each UTC day; the first instant of a day
    takes the last instant of the latest earlier day, looked up in a per-day
    table (one row per day), so no single task sees every instant.
    """
    inst = alerts.select("retrieved_at").distinct().withColumn("day", F.to_date("retrieved_at"))
    by_day = Window.partitionBy("day").orderBy("retrieved_at")
    inst = inst.select("retrieved_at", "day",
                       F.lag("retrieved_at").over(by_day).alias("prev_in_day"),
                       F.lead("retrieved_at").over(by_day).alias("next_in_day"))
    days = inst.groupBy("day").agg(F.min("retrieved_at").alias("first"), F.max("retrieved_at").alias("last"))
    ordered = Window.orderBy("day")
    days = days.select("day", F.lag("last").over(ordered).alias("prev_day_last"),
                       F.lead("first").over(ordered).alias("next_day_first"))
    out = inst.join(days, "day")
    return out.select(
        "retrieved_at",
        F.coalesce("prev_in_day", "prev_day_last").alias("previous"),
        F.coalesce("next_in_day", "next_day_first").alias("next"))


def snapshot_changes(alerts: DataFrame) -> DataFrame:
    """Alerts that appeared, disappeared or stayed between consecutive retrievals."""
    inst = retrieval_instants(alerts)
    pairs = alerts.select("alert_id", "retrieved_at").distinct()
    with_prev = pairs.join(inst.select("retrieved_at", "previous"), "retrieved_at")
    earlier = pairs.select("alert_id", F.col("retrieved_at").alias("previous"), F.lit(True).alias("_seen"))
    now = (with_prev.join(earlier, ["alert_id", "previous"], "left")
           .groupBy("retrieved_at")
           .agg(F.count(F.when(F.col("_seen").isNull(), 1)).alias("new_alerts"),
                F.count(F.col("_seen")).alias("kept_alerts")))
    with_next = pairs.join(inst.select("retrieved_at", "next"), "retrieved_at") \
        .where(F.col("next").isNotNull())
    later = pairs.select("alert_id", F.col("retrieved_at").alias("next"))
    dropped = (with_next.join(later, ["alert_id", "next"], "left_anti")
               .groupBy(F.col("next").alias("retrieved_at"))
               .agg(F.count(F.lit(1)).alias("dropped_alerts")))
    return (inst.select("retrieved_at", "previous")
            .join(now, "retrieved_at", "left")
            .join(dropped, "retrieved_at", "left")
            .select("retrieved_at", "previous",
                    F.coalesce("new_alerts", F.lit(0).cast("long")).alias("new_alerts"),
                    F.coalesce("dropped_alerts", F.lit(0).cast("long")).alias("dropped_alerts"),
                    F.coalesce("kept_alerts", F.lit(0).cast("long")).alias("kept_alerts")))


def latest_alert_state(alerts: DataFrame) -> DataFrame:
    """Per (alert, county): last retrieval listing it and whether the newest one still does."""
    newest = exposure.latest_retrieval(alerts)
    listings = alerts.select("alert_id", "county_fips", "retrieved_at").distinct()
    return (listings.groupBy("alert_id", "county_fips")
            .agg(F.max("retrieved_at").alias("last_retrieved"),
                 F.count(F.lit(1)).alias("listings"))
            .withColumn("still_listed", F.col("last_retrieved") == newest))


def event_county_coverage(alerts: DataFrame) -> DataFrame:
    """Per event text: distinct alerts, counties reached, rows and top rank.

    Each distinct count is its own distinct-then-count branch, joined on the
    event (one row per event on each side).
    """
    totals = alerts.groupBy("event").agg(F.count(F.lit(1)).alias("rows"),
                                         F.max("severity_rank").alias("max_rank"))
    n_alerts = (alerts.select("event", "alert_id").distinct()
                .groupBy("event").agg(F.count(F.lit(1)).alias("alerts")))
    n_counties = (alerts.select("event", "county_fips").distinct()
                  .groupBy("event").agg(F.count(F.lit(1)).alias("counties")))
    return (totals.join(n_alerts, "event").join(n_counties, "event")
            .select("event", "alerts", "counties", "rows", "max_rank"))


def compact_history(alerts: DataFrame) -> DataFrame:
    """Each alert-county record once per unbroken run of retrievals that listed it.

    A record is all columns but ``retrieved_at``; repeated rows count once, and an
    instant without the record ends its run.  Each row is shipped once, and runs
    are cut in one pass over a record's rows in the order of their instants.

    Adds first_retrieved, last_retrieved and retrievals to the record's columns;
    :func:`restore_retrieval` reverses it.
    """
    record = [c for c in ALERT_COLUMNS if c != "retrieved_at"]
    numbers = global_position(alerts.select("retrieved_at").distinct(), [F.col("retrieved_at")], "n")
    listed = alerts.join(send_if_few(numbers), "retrieved_at").select(*record, "retrieved_at", "n")
    in_time = Window.partitionBy(*record).orderBy("n")
    starts = F.coalesce(F.lag("n").over(in_time) < F.col("n") - 1, F.lit(True))
    ends = F.coalesce(F.lead("n").over(in_time) > F.col("n") + 1, F.lit(True))
    edges = listed.withColumns({"starts": starts, "ends": ends}).where("starts OR ends")

    def last(column: str) -> Column:
        """The value at the run's end, which is the row itself or the next edge."""
        return F.when(F.col("ends"), F.col(column)).otherwise(F.lead(column).over(in_time))

    runs = edges.withColumns({"last_retrieved": last("retrieved_at"), "last_n": last("n")}).where("starts")
    return runs.select(*record, F.col("retrieved_at").alias("first_retrieved"), "last_retrieved",
                       (F.col("last_n") - F.col("n") + 1).alias("retrievals"))


def restore_retrieval(compacted: DataFrame, retrieved_at: Column) -> DataFrame:
    """The distinct alert rows of one retrieval instant, from :func:`compact_history` alone."""
    listed = compacted.where((F.col("first_retrieved") <= retrieved_at) & (F.col("last_retrieved") >= retrieved_at))
    return listed.withColumn("retrieved_at", retrieved_at).select(*ALERT_COLUMNS)


def county_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Per county, maximal periods in which some alert was in force.

    Closed intervals that overlap or touch merge.  Alert rows repeat across
    retrievals, so intervals are first reduced to distinct
    (county, alert, start, end).  Merging is then split so that no county,
    however hot, is ordered in a single task:

    1. local episodes per (county, week of the interval's start), in parallel;
    2. the local episodes (far fewer rows) are merged per county;
    3. every interval is mapped to its county episode through its local one,
       and episodes are aggregated (distinct alerts, top rank).
    """
    iv = (alerts.where(F.col("effective_at").isNotNull() & F.col("expires_at").isNotNull()
                       & (F.col("effective_at") <= F.col("expires_at")))
          .groupBy("county_fips", "alert_id", "effective_at", "expires_at")
          .agg(F.max("severity_rank").alias("rank"))
          .withColumn("week", F.date_trunc("week", "effective_at")))
    w1 = Window.partitionBy("county_fips", "week").orderBy("effective_at", "expires_at", "alert_id")
    reach1 = F.max("expires_at").over(w1.rowsBetween(Window.unboundedPreceding, -1))
    new1 = F.when(reach1.isNull() | (F.col("effective_at") > reach1), 1).otherwise(0)
    iv = iv.withColumn("_new", new1).withColumn(
        "local", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")
    local = (iv.groupBy("county_fips", "week", "local")
             .agg(F.min("effective_at").alias("ls"), F.max("expires_at").alias("le")))
    w2 = Window.partitionBy("county_fips").orderBy("ls", "le", "week", "local")
    reach2 = F.max("le").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    new2 = F.when(reach2.isNull() | (F.col("ls") > reach2), 1).otherwise(0)
    mapping = (local.withColumn("_new", new2)
               .withColumn("episode", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
               .select("county_fips", "week", "local", "episode"))
    return (iv.join(mapping, ["county_fips", "week", "local"])
            .groupBy("county_fips", "episode")
            .agg(F.min("effective_at").alias("episode_start"), F.max("expires_at").alias("episode_end"),
                 F.count_distinct("alert_id").alias("alerts"), F.max("rank").alias("max_rank"))
            .select("county_fips", "episode_start", "episode_end", "alerts", "max_rank"))


def facility_exposure_history(facilities: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per facility: how often, when and how severely its county was under an active alert.

    Exposure is first reduced to one row per (county, instant), then to one
    row per county, and only then joined to facilities (many-to-one).
    """
    per_instant = (self_active(alerts).groupBy("county_fips", "retrieved_at")
                   .agg(F.max("severity_rank").alias("rank")))
    per_county = per_instant.groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("exposed_instants"),
        F.min("retrieved_at").alias("first_exposed"),
        F.max("retrieved_at").alias("last_exposed"),
        F.max("rank").alias("worst_rank"))
    joined = facilities.select("facility_id", "county_fips").join(per_county, "county_fips", "left")
    return joined.select(
        "facility_id", "county_fips",
        F.coalesce("exposed_instants", F.lit(0).cast("long")).alias("exposed_instants"),
        "first_exposed", "last_exposed",
        F.coalesce("worst_rank", F.lit(0)).alias("worst_rank"))


BANDS = ["HIGH", "MEDIUM", "LOW"]


def risk_band_timeline(facilities: DataFrame, alerts: DataFrame) -> DataFrame:
    """Facilities per risk band at every retrieval instant, over all alert rows.

    A facility's band depends only on its shortfall points and its county's
    highest active rank (0..4), so facilities are summarised once per county as
    band counts for each possible rank.  Time is then swept once: when a
    county enters or leaves a rank, its counts at that rank are exchanged for those
    one rank lower, and running totals of these changes give the bands at each
    instant.  The work grows with the changes and the instants, not with
    instants x counties.
    """
    fac = facilities.select(
        "county_fips",
        shortfall_points(days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units")),
                         F.col("safety_stock_days")).alias("shortfall"))
    cols = []
    for r in range(5):
        band = risk_band(F.col("shortfall") + weather_points(F.lit(r)))
        for b in BANDS:
            cols.append(F.count(F.when(band == b, 1)).alias(f"n{r}_{b}"))
    profile = fac.groupBy("county_fips").agg(*cols)

    # What each run of a county at a rank adds to a band: exposed facilities, and
    # facilities in all (rank 0 scores like no alert, so it moves none).
    runs = _rank_runs(alerts).join(profile, "county_fips")
    changes = []
    for b in BANDS:
        gains = [F.col(f"n{r}_{b}") - (F.col(f"n{r - 1}_{b}") if r else 0) for r in range(5)]
        gain = F.element_at(F.array(*gains), F.col("level") + 1)
        moved = F.when(F.col("level") > 0, gain).otherwise(0)
        # Both ends belong to the run: it starts before an instant at its start and ends after one at its end.
        changes += [F.struct(F.lit(b).alias("risk_band"), F.col(at).alias("at"), F.lit(phase).alias("phase"),
                             (sign * moved).alias("moved"), (sign * gain).alias("gain"))
                    for at, phase, sign in (("start", 0, 1), ("end", 2, -1))]
    changes = runs.select(F.inline(F.array(*changes))).groupBy("risk_band", "at", "phase").agg(
        F.sum("moved").alias("moved"), F.sum("gain").alias("gain"))
    instants = alerts.select(F.col("retrieved_at").alias("at")).distinct().select(
        F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("risk_band"), "at", F.lit(1).alias("phase"),
        F.lit(0).cast("long").alias("moved"), F.lit(0).cast("long").alias("gain"))
    swept = running_totals(changes.unionByName(instants), "risk_band", [F.col("at"), F.col("phase")],
                           {"delta": "moved", "exposed": "gain"}).where("phase = 1")
    baseline = profile.agg(*[F.sum(f"n0_{b}").alias(b) for b in BANDS]).select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("risk_band"), F.col(b).alias("base")) for b in BANDS])))
    out = swept.join(F.broadcast(baseline), "risk_band").select(  # baseline has one row per band
        F.col("at").alias("as_of"), "risk_band", (F.col("base") + F.col("delta")).cast("long").alias("facilities"),
        F.col("exposed").cast("long").alias("exposed"))
    return out.where(F.col("facilities") > 0)


def merge_intervals(df: DataFrame, keys: list[str], start: str = "start", end: str = "end") -> DataFrame:
    """Union of closed intervals per group: ``keys + [start, end]``, one row per maximal run.

    Overlapping or touching intervals merge.  Intervals are merged per
    (group, week of start) first, in parallel, and the resulting local runs
    (far fewer rows) are merged per group, so a hot group is never ordered
    in one task.
    """
    iv = df.select(*keys, start, end).distinct().withColumn("_week", F.date_trunc("week", start))
    w1 = Window.partitionBy(*keys, "_week").orderBy(start, end)
    reach1 = F.max(end).over(w1.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("_new", F.when(reach1.isNull() | (F.col(start) > reach1), 1).otherwise(0))
    iv = iv.withColumn("_run", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = iv.groupBy(*keys, "_week", "_run").agg(F.min(start).alias(start), F.max(end).alias(end))
    w2 = Window.partitionBy(*keys).orderBy(start, end)
    reach2 = F.max(end).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    local = local.withColumn("_new", F.when(reach2.isNull() | (F.col(start) > reach2), 1).otherwise(0))
    local = local.withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return local.groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def _rank_runs(alerts: DataFrame) -> DataFrame:
    """(county_fips, level, start, end): when a county has an alert of this rank or higher in force.

    Open ends are clipped to the span of the retrieval instants.  Each interval
    counts for every rank up to its own, and intervals are merged per (county, level).
    """
    lo = alerts.agg(F.min("retrieved_at")).scalar()
    hi = alerts.agg(F.max("retrieved_at")).scalar()
    start = F.greatest(F.coalesce(F.col("effective_at"), lo), lo)
    end = F.least(F.coalesce(F.col("expires_at"), hi), hi)
    iv = (alerts.where(F.col("effective_at").isNull() | F.col("expires_at").isNull()
                       | (F.col("effective_at") <= F.col("expires_at")))
          .select("county_fips", start.alias("start"), end.alias("end"), "severity_rank")
          .where(F.col("start") <= F.col("end")))
    levels = iv.select("county_fips", "start", "end",
                       F.explode(F.sequence(F.lit(0), F.greatest(F.col("severity_rank"), F.lit(0)))).alias("level"))
    return merge_intervals(levels, ["county_fips", "level"])
