"""Whole jobs: each reads the raw tables under a folder and returns a result.

Every job takes ``(spark, root)`` where ``root`` holds the parquet tables
(``sale_rows``, ``purchase_rows``, ``stock_rows``, ``sheet_cells``, and the
shared ``part`` / ``lineitem``), and returns a DataFrame without running it.
"""
