"""statvault: economic indicator time series on Spark.

Landed statistical releases (API response bodies, period CSV files and
decoded workbooks) are kept as raw vintages, normalised into one long table
of dated decimal observations, merged idempotently into a staging table and
turned into a calendar-aligned metrics mart (net, month-over-month and
year-over-year change) with data-quality checks. Every step is a DataFrame
transformation; batch jobs live in ``statvault.plans`` and the continuous
variants in ``statvault.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
