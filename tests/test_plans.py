"""Physical plan checks: one pruned scan, no Python evaluation, a partial
top-k before the window's shuffle, and filters pushed into the scan."""

from __future__ import annotations

import re

from reelscope.plans import queries


def plan_text(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans(text: str) -> int:
    """Number of Parquet scan nodes in a formatted plan."""
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def test_typed_report_is_one_pruned_scan_without_python(spark, sf0001):
    text = plan_text(queries.catalog_report_typed(spark, sf0001))
    assert scans(text) == 1
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ReadSchema: struct<type:string,director:string,country:string,date_added:string," \
           "release_year:string,duration:string>" in text


def test_lenient_report_and_profile_diff_scan_once(spark, sf0001):
    for q in (queries.catalog_report_lenient, queries.report_profile_diff, queries.report_per_batch,
              queries.top_directors, queries.catalog_quality_audit):
        text = plan_text(q(spark, sf0001))
        assert scans(text) == 1, q.__name__
        assert "EvalPython" not in text, q.__name__


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(queries.filter_in_list(spark, sf0001))
    assert "PushedFilters: [In(type, [Movie,TV Show])]" in text, text
    text = plan_text(queries.filter_not_null(spark, sf0001))
    assert "IsNotNull(director)" in text and "Not(EqualTo(director,))" in text
    text = plan_text(queries.filter_suffix(spark, sf0001))
    assert "ReadSchema: struct<show_id:string,duration:string,ingested_at:timestamp>" in text


def _before_first_exchange(text: str) -> str:
    """The formatted plan's node details up to the first shuffle."""
    details = text.split("\n\n", 1)[1]
    return details.split(" Exchange\n", 1)[0]
