"""Report sinks.

* ``json_dataset_sink``: a folder of JSON Lines, one object per report row,
  replacing earlier content of the folder.
* ``json_document_sink``: one indented JSON document at an exact path, the
  form a dashboard fetches.  Readers see the old or the new document, never a
  partial one: it is renamed over the target, or on object stores uploaded to it.

Both keep NULL report fields as ``null`` instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.sources import filesystem
from reelscope.sources.reports import read_report_json


def json_dataset_sink(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON Lines into the folder ``uri``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(uri)


def read_json_dataset(spark: SparkSession, uri: str) -> DataFrame:
    return read_report_json(spark, uri, multiline=False)


def json_document_sink(report: DataFrame, path: str) -> None:
    """Publish a one-row report as an indented JSON object at ``path``.

    The document is rendered by ``to_json`` on the executors; the single
    rendered string (a report has at most a few dozen map entries) then replaces
    the document at ``path`` in one step.
    A DataFrame with more than one row is refused rather than published as
    several documents in one file."""
    spark = report.sparkSession
    rendered = report.select(
        F.to_json(F.struct(*report.columns), {"pretty": "true", "ignoreNullFields": "false"}).alias("value")
    ).take(2)
    if len(rendered) != 1:
        raise ValueError(f"a JSON document holds exactly one report row, got {len(rendered)}+")
    filesystem.write_text_replacing(spark, path, rendered[0]["value"] + "\n")


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    return read_report_json(spark, path, multiline=True)
