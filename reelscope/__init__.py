"""reelscope: catalog analytics on Spark.

Reduces a film and series catalog (CSV exports or tables) to one report of
leading countries and directors, titles per type and release year, the
busiest day for additions and mean running times; publishes it as JSON and
unfolds published reports into dashboard tables.

The main entry points:

* ``reelscope.operators.report.catalog_report`` - the report in one scan.
* ``reelscope.profiles.TYPED`` / ``LENIENT`` - the two cleaning profiles.
* ``reelscope.sources`` - CSV, raw-line and report-document sources; sinks.
* ``reelscope.plans.jobs`` - batch jobs runnable with ``spark-submit``.
* ``reelscope.streaming`` - the continuously updated report.
"""

from reelscope.operators.report import catalog_report
from reelscope.profiles import LENIENT, TYPED, Profile

__all__ = ["catalog_report", "TYPED", "LENIENT", "Profile"]
