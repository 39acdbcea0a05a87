"""Retail stock, sales and purchases analytics on Spark.

Raw exports of shop control workbooks (stock, sales and purchases sheets)
arrive as text. The package turns them into typed tables and answers the
questions a shop owner asks of them: headline figures, weekly revenue,
product rankings, stale stock and a searchable product catalog.

Layout:

* ``functions``  column expressions (text parsing, formatting, names)
* ``sources``    readers for the raw sheet tables, decoded workbooks and
                 the shared part / line item tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs: read the tables under a folder, return a result
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from shelfwise.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
