"""Snapshot documents to curated alert-county rows.

A snapshot of any size is split into its features, each a VARIANT, and all
of them are assessed with array functions on the snapshot's own row: id fallback,
required text, category defaults, SAME code lists, county codes and
validity times, each with the rule that breaks first.  The verdict for the
whole snapshot ("any error rejects it") is therefore computed without a
shuffle or a join; each assessed snapshot then crosses the network once, as
one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazard_supply.functions import json as J
from hazard_supply.functions.codes import county_from_same
from hazard_supply.functions.severity import severity_rank
from hazard_supply.functions.text import strip_text
from hazard_supply.functions.timestamps import instant_from_parts, iso_parts, snapshot_stamp
from hazard_supply.schemas import ALERT_COLUMNS
from hazard_supply.session import configure
from hazard_supply.sources.snapshots import first_landed_keys, keep_first_landed, with_digest

# Feature-level rules, in the order the first broken one is reported; the
# per-code rules follow, code by code.
FEATURE_RULES = [
    "feature_not_object", "properties_not_object", "bad_alert_id", "bad_event", "bad_severity",
    "bad_certainty", "bad_urgency", "bad_area_description", "same_not_list",
]
CODE_RULES = ["same_not_string", "bad_county_code", "bad_effective", "bad_expires"]


def fence(df: DataFrame) -> DataFrame:
    """Stop filters from being pushed into the columns computed so far.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into the predicate.  For the JSON assessment that would
    copy the whole parse-and-check expression into the filter, re-running
    it per reference.  Passing the row through a one-element ``explode``
    (a Generate node) keeps later filters above it; the cost is one struct
    per row, with no shuffle.
    """
    cols = df.columns
    packed = df.select(F.explode(F.array(F.struct(*cols))).alias("_row"))
    return packed.select(*[F.col("_row." + c).alias(c) for c in cols])


def document_error(payload: Column, retrieved_at: Column) -> Column:
    """First failing document check: not_json, bad_stamp, no_features_list."""
    return J.once(J.document_type(payload), lambda kind: (
        F.when(kind.isNull(), F.lit("not_json"))
        .when(retrieved_at.isNull(), F.lit("bad_stamp"))
        .when((kind != "object") | J.list_under(payload, "features").isNull(), F.lit("no_features_list"))))


def feature_count(payload: Column) -> Column:
    """Length of the top-level ``features`` array.

    0 for a JSON object without ``features``; NULL when the payload is not
    one strict JSON value, not an object, or ``features`` is not an array.
    """
    return F.when(J.document_type(payload) == "object",
                  F.when(J.has_key(payload, "features"), F.array_size(J.list_under(payload, "features")))
                  .otherwise(F.lit(0))).cast("int")


def _locate(f: Column, i: Column) -> Column:
    """Pass 1 over one feature: its index, whether it is an object, its properties and id."""
    return F.struct(
        i.cast("int").alias("feature_index"),
        J.is_object(f).alias("is_object"),
        J.field(f, "properties").alias("props"),
        J.typed(J.field(f, "id")).alias("fid"),
    )


def _pick(a: Column) -> Column:
    """Pass 2: the property values that are read, each with its JSON type."""
    props = a["props"]
    geocode = J.field(props, "geocode")
    return F.struct(
        a["feature_index"].alias("feature_index"),
        a["is_object"].alias("is_object"),
        J.is_object(props).alias("props_object"),
        a["fid"].alias("fid"),
        J.typed(J.field(props, "id")).alias("pid"),
        J.typed(J.field(props, "event")).alias("event"),
        J.typed(J.field(props, "areaDesc")).alias("area"),
        J.typed(J.field(props, "severity")).alias("severity"),
        J.typed(J.field(props, "certainty")).alias("certainty"),
        J.typed(J.field(props, "urgency")).alias("urgency"),
        J.typed(F.when(J.is_object(geocode), J.field(geocode, "SAME"))).alias("same"),
        J.typed(J.field(props, "effective")).alias("effective"),
        J.typed(J.field(props, "expires")).alias("expires"),
    )


def _texts(p: Column) -> Column:
    """Pass 3: stripped strings out of the typed values; the id falls back when falsy."""
    def absent(x):
        return x["v"].isNull()

    def null_or_absent(x):
        return x["v"].isNull() | (x["t"] == "VOID")

    return F.struct(
        p["feature_index"].alias("feature_index"),
        p["is_object"].alias("is_object"),
        p["props_object"].alias("props_object"),
        strip_text(F.when(J.typed_falsy(p["fid"]), J.typed_string(p["pid"]))
                   .otherwise(J.typed_string(p["fid"]))).alias("id_text"),
        strip_text(J.typed_string(p["event"])).alias("event_text"),
        strip_text(J.typed_string(p["area"])).alias("area_text"),
        absent(p["severity"]).alias("severity_absent"),
        strip_text(J.typed_string(p["severity"])).alias("severity_text"),
        absent(p["certainty"]).alias("certainty_absent"),
        strip_text(J.typed_string(p["certainty"])).alias("certainty_text"),
        absent(p["urgency"]).alias("urgency_absent"),
        strip_text(J.typed_string(p["urgency"])).alias("urgency_text"),
        J.typed_falsy(p["same"]).alias("no_codes"),
        F.when(p["same"]["t"].startswith("ARRAY"), J.as_array(p["same"]["v"])).alias("same_list"),
        null_or_absent(p["effective"]).alias("effective_null"),
        J.typed_string(p["effective"]).alias("effective_text"),
        null_or_absent(p["expires"]).alias("expires_null"),
        J.typed_string(p["expires"]).alias("expires_text"),
    )


def _filled(stripped: Column) -> Column:
    """Stripped text, or NULL when it is NULL or empty."""
    return F.when(F.length(stripped) > 0, stripped)


def _category(absent: Column, stripped: Column) -> Column:
    """Absent -> 'Unknown'; present -> stripped non-blank text, else NULL."""
    return F.when(absent, F.lit("Unknown")).otherwise(_filled(stripped))


def _extract(x: Column) -> Column:
    """Pass 4: cleaned text, category defaults, code lists and the fields of the times."""
    return F.struct(
        x["feature_index"].alias("feature_index"),
        x["is_object"].alias("is_object"),
        x["props_object"].alias("props_object"),
        _filled(x["id_text"]).alias("alert_id"),
        _filled(x["event_text"]).alias("event"),
        _filled(x["area_text"]).alias("area_description"),
        _category(x["severity_absent"], x["severity_text"]).alias("severity"),
        _category(x["certainty_absent"], x["certainty_text"]).alias("certainty"),
        _category(x["urgency_absent"], x["urgency_text"]).alias("urgency"),
        x["no_codes"].alias("no_codes"),
        x["same_list"].alias("same_list"),
        F.struct(x["effective_null"].alias("null"),
                 iso_parts(x["effective_text"]).alias("parts")).alias("effective"),
        F.struct(x["expires_null"].alias("null"),
                 iso_parts(x["expires_text"]).alias("parts")).alias("expires"),
    )


def _instants(x: Column) -> Column:
    """Pass 5: validity instants from their parsed fields."""
    return x.withField("effective", F.struct(x["effective"]["null"].alias("null"),
                                             instant_from_parts(x["effective"]["parts"]).alias("ts"))) \
            .withField("expires", F.struct(x["expires"]["null"].alias("null"),
                                           instant_from_parts(x["expires"]["parts"]).alias("ts")))


def _code(c: Column, j: Column) -> Column:
    """One SAME list element: its text (strings only) and the county code."""
    typed = J.typed(c)
    return F.struct(j.cast("int").alias("code_index"), J.typed_string(typed).alias("same_code"))


def _code_checked(c: Column) -> Column:
    county = county_from_same(c["same_code"])
    not_string = F.when(c["same_code"].isNull(), F.lit("same_not_string"))
    return F.struct(
        c["code_index"].alias("code_index"),
        c["same_code"].alias("same_code"),
        county.alias("county_fips"),
        not_string.alias("list_error"),
        F.coalesce(not_string, F.when(county.isNull(), F.lit("bad_county_code"))).alias("code_error"),
    )


def _assess(x: Column) -> Column:
    """Pass 6: errors per rule and the feature's first broken rule."""
    feature_error = (F.when(~x["is_object"], F.lit("feature_not_object"))
                     .when(~x["props_object"], F.lit("properties_not_object")))
    id_error = F.when(x["alert_id"].isNull(), F.lit("bad_alert_id"))
    text_error = (F.when(x["event"].isNull(), F.lit("bad_event"))
                  .when(x["area_description"].isNull(), F.lit("bad_area_description")))
    category_error = (F.when(x["severity"].isNull(), F.lit("bad_severity"))
                      .when(x["certainty"].isNull(), F.lit("bad_certainty"))
                      .when(x["urgency"].isNull(), F.lit("bad_urgency")))
    same_not_list = ~x["no_codes"] & x["same_list"].isNull()
    codes = F.when(~x["no_codes"],
                   F.transform(F.transform(x["same_list"], _code), _code_checked))
    has_code_rows = same_not_list | (F.coalesce(F.array_size(codes), F.lit(0)) > 0)
    eff_ok = x["effective"]["null"] | x["effective"]["ts"].isNotNull()
    exp_ok = x["expires"]["null"] | x["expires"]["ts"].isNotNull()
    time_error = (F.when(~eff_ok, F.lit("bad_effective"))
                  .when(~exp_ok, F.lit("bad_expires")))
    first_code_error = F.get(F.filter(F.transform(codes, lambda c: c["code_error"]),
                                      lambda e: e.isNotNull()), 0)
    first_code0 = F.get(codes, 0)["code_error"]
    # Codes are checked in order, and the times with each code, so a bad time
    # surfaces at the first code unless that code is itself malformed.
    per_code = F.coalesce(first_code0, F.when(has_code_rows & ~same_not_list, time_error), first_code_error)
    first = F.coalesce(
        feature_error, id_error,
        F.when(x["event"].isNull(), F.lit("bad_event")),
        category_error,
        F.when(x["area_description"].isNull(), F.lit("bad_area_description")),
        F.when(same_not_list, F.lit("same_not_list")),
        per_code,
    )
    return F.struct(
        x["feature_index"].alias("feature_index"),
        feature_error.alias("feature_error"),
        x["alert_id"].alias("alert_id"), id_error.alias("id_error"),
        x["event"].alias("event"), x["area_description"].alias("area_description"),
        text_error.alias("text_error"),
        x["severity"].alias("severity"), x["certainty"].alias("certainty"),
        x["urgency"].alias("urgency"), category_error.alias("category_error"),
        same_not_list.alias("same_not_list"), codes.alias("codes"),
        has_code_rows.alias("has_code_rows"),
        x["effective"]["ts"].alias("effective_at"), x["expires"]["ts"].alias("expires_at"),
        time_error.alias("time_error"),
        first.alias("error"),
    )


_PASS_CACHE: dict = {}


def _feature_passes(spark) -> list[Column]:
    """The feature-assessment expressions, built once per Spark application.

    They refer to columns by name only, so the same unresolved expressions
    can be reused by every query; building them costs thousands of calls
    into the JVM, which would otherwise be repeated for each query.
    """
    key = spark.sparkContext.applicationId
    if _PASS_CACHE.get("key") != key:
        located = F.when(F.col("doc_error").isNull(),
                         F.transform(J.variants_under(F.col("payload"), "features"), _locate))
        steps = [F.transform("features", step) for step in (_pick, _texts, _extract, _instants, _assess)]
        _PASS_CACHE.clear()
        _PASS_CACHE.update(key=key, passes=[located] + steps)
    return _PASS_CACHE["passes"]


def assess_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot name with its document verdict and assessed features.

    The copy used for a name is its earliest landed one (ties: smallest
    payload).

    Columns: file_name, landed_at, retrieved_at, doc_error, features (array of
    assessed feature structs, NULL unless the document is valid), first_error,
    error_feature, status.
    """
    configure(snapshots.sparkSession)
    snaps = with_digest(snapshots).withColumn("retrieved_at", snapshot_stamp(F.col("file_name")))
    snaps = snaps.withColumn("doc_error", document_error(F.col("payload"), F.col("retrieved_at")))
    base = ["file_name", "landed_at", "digest", "retrieved_at", "doc_error"]
    passes = _feature_passes(snapshots.sparkSession)
    snaps = snaps.select(*base, passes[0].alias("features"))
    # Each pass reads only fields of the previous one, so no JSON value is
    # typed or parsed twice and the expressions stay small.
    for step in passes[1:]:
        snaps = snaps.select(*base, step.alias("features"))
    bad = F.get(F.filter("features", lambda f: f["error"].isNotNull()), 0)
    snaps = snaps.select("*", bad.alias("_bad"))
    first_error = F.coalesce(F.col("doc_error"), F.col("_bad.error"))
    assessed = fence(snaps.select(
        "file_name", "landed_at", "digest", "retrieved_at", "doc_error", "features",
        first_error.alias("first_error"),
        F.when(F.col("doc_error").isNull(), F.col("_bad.feature_index")).alias("error_feature"),
        F.when(first_error.isNull(), "valid").otherwise("rejected").alias("status")))
    # Every landed copy is assessed where it was read; only the compact
    # assessment of the winning copy of each name crosses the network.
    return keep_first_landed(assessed, first_landed_keys(snapshots)).drop("digest")


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per snapshot name: retrieval instant and the first failing document check."""
    ts = snapshot_stamp(F.col("file_name"))
    checked = fence(with_digest(snapshots).select("file_name", "landed_at", "digest", ts.alias("retrieved_at"),
                                                  document_error(F.col("payload"), ts).alias("error")))
    return keep_first_landed(checked, first_landed_keys(snapshots)).select("file_name", "retrieved_at", "error")


def snapshot_alert_counts(snapshots: DataFrame) -> DataFrame:
    """Features per snapshot before county expansion; see :func:`feature_count`."""
    counted = fence(with_digest(snapshots).select("file_name", "landed_at", "digest",
                                                  feature_count(F.col("payload")).alias("feature_count")))
    return keep_first_landed(counted, first_landed_keys(snapshots)).select("file_name", "feature_count")


def _valid_features(assessed: DataFrame) -> DataFrame:
    return (assessed.where(F.col("doc_error").isNull())
            .select("file_name", F.explode("features").alias("f")))


def explode_features(assessed: DataFrame) -> DataFrame:
    """One row per feature of each valid snapshot, flagging non-object features."""
    return _valid_features(assessed).select(
        "file_name", F.col("f.feature_index").alias("feature_index"),
        F.col("f.feature_error").alias("error"))


def _object_features(assessed: DataFrame) -> DataFrame:
    return _valid_features(assessed).where(F.col("f.feature_error").isNull())


def resolve_alert_ids(assessed: DataFrame) -> DataFrame:
    return _object_features(assessed).select(
        "file_name", F.col("f.feature_index").alias("feature_index"),
        F.col("f.alert_id").alias("alert_id"), F.col("f.alert_id").alias("source_url"),
        F.col("f.id_error").alias("error"))


def clean_required_text(assessed: DataFrame) -> DataFrame:
    return _object_features(assessed).select(
        "file_name", F.col("f.feature_index").alias("feature_index"),
        F.col("f.event").alias("event"), F.col("f.area_description").alias("area_description"),
        F.col("f.text_error").alias("error"))


def default_categories(assessed: DataFrame) -> DataFrame:
    return _object_features(assessed).select(
        "file_name", F.col("f.feature_index").alias("feature_index"),
        F.col("f.severity").alias("severity"), F.col("f.certainty").alias("certainty"),
        F.col("f.urgency").alias("urgency"), F.col("f.category_error").alias("error"))


def explode_counties(assessed: DataFrame) -> DataFrame:
    """One row per listed SAME code; one flagged row for a non-list SAME value."""
    feats = _object_features(assessed)
    not_list = feats.where(F.col("f.same_not_list")).select(
        "file_name", F.col("f.feature_index").alias("feature_index"),
        F.lit(None).cast("int").alias("code_index"), F.lit(None).cast("string").alias("same_code"),
        F.lit("same_not_list").alias("error"))
    listed = feats.select("file_name", F.col("f.feature_index").alias("feature_index"),
                          F.explode("f.codes").alias("c")).select(
        "file_name", "feature_index", F.col("c.code_index").alias("code_index"),
        F.col("c.same_code").alias("same_code"), F.col("c.list_error").alias("error"))
    return listed.unionByName(not_list)


def normalize_county_codes(assessed: DataFrame) -> DataFrame:
    codes = (_object_features(assessed)
             .select("file_name", F.col("f.feature_index").alias("feature_index"),
                     F.explode("f.codes").alias("c"))
             .where(F.col("c.list_error").isNull()))
    return codes.select("file_name", "feature_index", F.col("c.code_index").alias("code_index"),
                        F.col("c.county_fips").alias("county_fips"),
                        F.when(F.col("c.county_fips").isNull(), F.lit("bad_county_code")).alias("error"))


def parse_validity_times(assessed: DataFrame) -> DataFrame:
    """Validity interval of each feature that lists at least one code."""
    return (_object_features(assessed).where(F.col("f.has_code_rows"))
            .select("file_name", F.col("f.feature_index").alias("feature_index"),
                    F.col("f.effective_at").alias("effective_at"),
                    F.col("f.expires_at").alias("expires_at"),
                    F.col("f.time_error").alias("error")))


def alert_rows(assessed: DataFrame) -> DataFrame:
    """Curated alert-county rows of the accepted snapshots (12 columns, repeats kept)."""
    accepted = assessed.where(F.col("status") == "valid")
    rows = (accepted.select("retrieved_at", F.explode("features").alias("f"))
            .select("retrieved_at", "f", F.explode("f.codes").alias("c")))
    return rows.select(
        F.col("f.alert_id").alias("alert_id"),
        F.col("c.county_fips").alias("county_fips"),
        F.col("f.event").alias("event"),
        F.col("f.severity").alias("severity"),
        severity_rank(F.col("f.severity")).alias("severity_rank"),
        F.col("f.certainty").alias("certainty"),
        F.col("f.urgency").alias("urgency"),
        F.col("f.area_description").alias("area_description"),
        F.col("f.effective_at").alias("effective_at"),
        F.col("f.expires_at").alias("expires_at"),
        F.col("retrieved_at"),
        F.col("f.alert_id").alias("source_url"),
    ).select(*ALERT_COLUMNS)


def normalize_alerts(snapshots: DataFrame) -> DataFrame:
    """Landed snapshots to curated alert-county rows; rejected snapshots give none."""
    return alert_rows(assess_snapshots(snapshots))


def quarantine(assessed: DataFrame) -> DataFrame:
    """Rejected snapshots with their first broken rule and feature index."""
    return (assessed.where(F.col("status") == "rejected")
            .select("file_name", "landed_at", "retrieved_at", "first_error", "error_feature"))


def snapshot_validation_report(assessed: DataFrame) -> DataFrame:
    """Per snapshot: valid or rejected, the first broken rule, where, and rows produced."""
    produced = F.aggregate(
        F.col("features"), F.lit(0).cast("long"),
        lambda acc, f: acc + F.coalesce(F.array_size(f["codes"]), F.lit(0)).cast("long"))
    rows = F.when(F.col("status") == "valid", F.coalesce(produced, F.lit(0).cast("long"))) \
        .otherwise(F.lit(0).cast("long"))
    return assessed.select("file_name", "status", "first_error", "error_feature",
                           rows.alias("alert_rows"))
