"""Dashboard tables from report rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscope.operators import series


def reports(spark):
    return spark.sql(
        """SELECT * FROM VALUES
             (1L, map('Brazil', 2L, 'Japan', 2L, 'Brazil, Japan', 1L), map('Ana', 3L), map('Movie', 4L, 'TV Show', 2L),
              map('2019', 2L, 'unknown', 1L, '2001', 1L, ' 2018', 5L, '2019.0', 1L, '0', 1L, '4294967295', 1L),
              named_struct('duration', 100.5D, 'seasons', 2.5D), 6L, 'January 1, 2020'),
             (2L, map('X', 0L), CAST(NULL AS MAP<STRING, BIGINT>), map(), map(),
              named_struct('duration', -2.5D, 'seasons', CAST(NULL AS DOUBLE)), 0L, CAST(NULL AS STRING))
           AS t(doc_id, top_countries, top_directors, total_types, releases, means, total, day_with_more_additions)"""
    )


def test_kpi_rounding_and_labels(spark):
    rows = {r.doc_id: r for r in series.kpi_summary(reports(spark)).collect()}
    assert (rows[1].minutes, rows[1].seasons) == (101, 3)
    assert (rows[1].minutes_label, rows[1].seasons_label) == ("101 minuto(s)", "3 temporada(s)")
    assert rows[1].busiest_day == "January 1, 2020" and rows[1].total == 6
    assert (rows[2].minutes, rows[2].seasons, rows[2].seasons_label) == (-2, None, None)


def test_category_series_positions_and_shares(spark):
    rows = series.category_series(reports(spark)).orderBy("doc_id", "series", "position").collect()
    countries = [(r.position, r.label, r.value, r.share) for r in rows if r.doc_id == 1 and r.series == "countries"]
    assert countries == [(1, "Brazil", 2, 0.4), (2, "Japan", 2, 0.4), (3, "Brazil, Japan", 1, 0.2)]
    for doc, name in {(r.doc_id, r.series) for r in rows if r.doc_id == 1}:
        shares = [r.share for r in rows if r.doc_id == doc and r.series == name]
        assert abs(sum(shares) - 1.0) < 1e-12
    zero = [r for r in rows if r.doc_id == 2]
    assert [(r.series, r.label, r.share) for r in zero] == [("countries", "X", None)]


def test_release_series_order(spark):
    rows = series.release_series(reports(spark)).where(F.col("doc_id") == 1).orderBy("position").collect()
    assert [r.label for r in rows] == ["0", "2001", "2019", "unknown", " 2018", "2019.0", "4294967295"]
    assert [r.position for r in rows] == list(range(1, 8))
    assert series.release_series(reports(spark)).where(F.col("doc_id") == 2).count() == 0
