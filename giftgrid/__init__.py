"""giftgrid: fundraising analytics on Apache Spark.

Donors, the projects ("assignments") they fund and their gifts are loaded,
validated, audited and analysed as composable DataFrame operations. Every
analysis is a lazy Spark plan: nothing is collected to the driver except
bounded summaries (a handful of quantile boundaries or one-row statistics).

Sub-packages:

* ``sources``   -- table schemas, readers, landing-file parsing, catalog sinks
* ``functions`` -- column expressions: exact decimal rounding, ratios, text
                   standardisation, calendar keys, tiles
* ``operators`` -- reusable distributed operators: validation, ranking and
                   running sums without single-partition windows, exact
                   percentiles, latest-record upserts, period growth
* ``plans``     -- the analyses themselves, one function per report
* ``streaming`` -- Structured Streaming versions of the landing-line jobs
* ``jobs``      -- one ``(spark, tables_dir)`` function per named query
"""

__all__ = ["jobs"]
