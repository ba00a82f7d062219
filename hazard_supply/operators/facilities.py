"""Facility rules, repeated ids and per-file verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.functions.codes import is_county_fips
from hazard_supply.sources.facilities import distinct_lines, read_facilities

INT_MIN, INT_MAX = -2147483648, 2147483647


def rule_errors(typed: DataFrame) -> DataFrame:
    """First rule that each typed line breaks on its own, in the order the rules are applied.

    Typing error; county not exactly five ASCII digits; negative stock;
    non-positive demand; negative safety days; a unit count outside 32 bits.
    """
    def out_of_int(c):
        return (F.col(c) < INT_MIN) | (F.col(c) > INT_MAX)

    rule = (F.when(F.col("error").isNotNull(), F.col("error"))
            .when(~is_county_fips(F.col("county_fips")), F.lit("bad_county_fips"))
            .when(F.col("on_hand_units") < 0, F.lit("negative_on_hand"))
            .when(F.col("daily_demand_units") <= 0, F.lit("nonpositive_demand"))
            .when(F.col("safety_stock_days") < 0, F.lit("negative_safety_stock"))
            .when(out_of_int("on_hand_units") | out_of_int("daily_demand_units"), F.lit("int_overflow")))
    return typed.withColumn("error", rule)


def line_errors(typed: DataFrame) -> DataFrame:
    """:func:`rule_errors`, then a facility id already used on an earlier clean line of the file."""
    checked = rule_errors(typed)
    # The first clean line of each (file, id) keeps the id; later clean lines repeat it.
    # Only ids that repeat are joined back, so many lines under one id stay spread over tasks.
    firsts = (checked.where(F.col("error").isNull())
              .groupBy(F.col("file_name").alias("_file"), F.col("facility_id").alias("_id"))
              .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
              .where(F.col("_first") < F.col("_last")))
    same_id = F.col("file_name").eqNullSafe(F.col("_file")) & F.col("facility_id").eqNullSafe(F.col("_id"))
    repeated = F.col("error").isNull() & (F.col("line_no") > F.col("_first"))
    return (checked.join(firsts, same_id, "left")
            .withColumn("error", F.when(repeated, F.lit("duplicate_facility_id")).otherwise(F.col("error")))
            .select(*checked.columns))


def validate_facilities(rows: DataFrame) -> DataFrame:
    """Every facility line with its first broken rule (NULL when clean)."""
    return line_errors(read_facilities(rows))


def check_unique_facilities(rows: DataFrame) -> DataFrame:
    """Facility ids listed on two or more lines of the same file."""
    lines = distinct_lines(rows).select(
        "file_name", "line_no", F.coalesce(F.col("facility_id"), F.lit("")).alias("facility_id"))
    return (lines.groupBy("file_name", "facility_id")
            .agg(F.count(F.lit(1)).alias("line_count"), F.min("line_no").alias("first_line"))
            .where(F.col("line_count") >= 2))


def facility_validation_report(checked: DataFrame) -> DataFrame:
    """Per inventory file: lines, bad lines, first bad line and its rule, verdict.

    One mergeable aggregate per file, so a very large file is combined
    map-side before the shuffle.
    """
    first_bad = F.min(F.when(F.col("error").isNotNull(),
                             F.struct(F.col("line_no").alias("line_no"), F.col("error").alias("error"))))
    report = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("error")).alias("bad_lines"),
        first_bad.alias("_first"))
    return report.select(
        "file_name", "lines", "bad_lines",
        F.col("_first.line_no").alias("first_error_line"),
        F.col("_first.error").alias("first_error"),
        F.when(F.col("bad_lines") == 0, "valid").otherwise("rejected").alias("status"))


def as_facilities(checked: DataFrame) -> DataFrame:
    """Clean lines as typed facility rows (the 7 curated columns)."""
    return checked.select(
        "file_name",
        *[F.col(c) for c in ["facility_id", "name", "county_fips", "resource_type"]],
        F.col("on_hand_units").cast("int").alias("on_hand_units"),
        F.col("daily_demand_units").cast("int").alias("daily_demand_units"),
        F.col("safety_stock_days"))


def clean_files(checked: DataFrame) -> DataFrame:
    """Lines of the files in which every line is clean."""
    bad_files = checked.where(F.col("error").isNotNull()).select("file_name").distinct()
    return checked.join(bad_files, "file_name", "left_anti")
