"""Named jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir/<name>.parquet`` and returns a DataFrame.  The
``*_SQL`` constants beside them state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""
