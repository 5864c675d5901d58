"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row


def normalize(value):
    """A hashable, order-free form of a result value: maps compare as sets,
    structs by field name, floats to 12 significant digits, timestamps as UTC."""
    if isinstance(value, Row):
        return normalize(value.asDict(recursive=False))
    if isinstance(value, dict):
        return ("{}", frozenset((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows_of_spark(df) -> list:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql: str) -> list:
    return sorted((normalize(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)


def duckdb_over(tables_dir: str, names=("titles", "catalog_lines", "report_documents", "title_details")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def assert_same_rows(spark_rows: list, duck_rows: list, name: str) -> None:
    assert len(spark_rows) == len(duck_rows), f"{name}: {len(spark_rows)} rows in Spark, {len(duck_rows)} in DuckDB"
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert a == b, f"{name}: first difference at sorted row {i}:\n spark={a!r}\n duck ={b!r}"
