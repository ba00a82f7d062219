"""Spark-native weather-exposure and supply-risk analytics.

The library turns landed weather-alert snapshots (GeoJSON documents) and
relief-supply facility inventories into curated alert-county rows, county
weather roll-ups and a ranked facility risk report.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst plans and distributes the work.

Sub-packages:

* ``functions``  column expressions (text trimming, JSON typing, ISO-8601
  parsing, county codes, numeric parsing, rounding)
* ``sources``    readers and writers: snapshots, facility CSV lines,
  the snapshot archive, curated tables and the CSV report
* ``operators``  validation, normalisation, exposure, scoring and history
  operators over DataFrames
* ``plans``      named jobs over a folder of tables, one per query
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
