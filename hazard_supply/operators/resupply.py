"""Which facilities ship spare stock to which facilities below their safety target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazard_supply.operators.ordering import last_seen, running_totals


def resupply_plan(risk: DataFrame) -> DataFrame:
    """Shipments between facilities of one resource type, highest risk served first.

    ``risk`` is the facility risk report.  A facility's target is its safety days
    times its daily demand, rounded up.  Within a type, all needed units are lined
    up in report order and all spare units from the lowest risk up; the
    k-th spare unit goes to the k-th needed one until either runs out.  So each
    facility holds one stretch of units on its line, and a shipment is where two
    stretches overlap: it starts where the later of them starts.

    Returns from_facility_id, to_facility_id, resource_type and units.
    """
    target = F.ceil(F.col("safety_stock_days") * F.col("daily_demand_units"))
    stock = risk.select("facility_id", "resource_type", "risk_score", (F.col("on_hand_units") - target).alias("over"))
    needs = _line(stock.where("over < 0"), [F.col("risk_score").desc(), F.col("facility_id")], "to")
    spares = _line(stock.where("over > 0"), [F.col("risk_score"), F.col("facility_id")], "from")
    starts = needs.unionByName(spares, allowMissingColumns=True)
    lined_up = last_seen(starts, "resource_type", [F.col("start"), F.col("to").isNull()], ["to", "from"])
    units = F.least("to.end", "from.end") - F.col("start")
    return (lined_up.where(F.col("to").isNotNull() & F.col("from").isNotNull())
            .select(F.col("from.id").alias("from_facility_id"), F.col("to.id").alias("to_facility_id"), "resource_type", units.alias("units"))
            .where("units > 0"))


def _line(stock: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Where each facility's units start on the line of its resource type, and ``name`` with its id and their end."""
    sized = stock.withColumn("size", F.abs("over"))
    line = running_totals(sized, "resource_type", order, {"start": "size"})
    return line.select("resource_type", "start", F.struct(F.col("facility_id").alias("id"), (F.col("start") + F.col("size")).alias("end")).alias(name))
