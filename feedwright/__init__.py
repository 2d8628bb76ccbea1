"""feedwright: trustworthy analytical tables from messy, repeatedly revised data feeds.

The package is a set of plain functions over Spark DataFrames:

* ``sources``    reading raw Parquet tables, forecast payloads, uploaded files, file listings
* ``functions``  column expressions: time parsing, lenient casts, key text, number text
* ``operators``  latest-row-per-key, daily rollup, reports, data-quality checks, ranking
* ``plans``      the weather models (staging, daily mart) and end-to-end compositions
* ``tables``     load-tagged Parquet tables: append, history, as-of reads, compaction, expiry
* ``ingest``     upload ingest: type inference, drift, additive evolution, receipts
* ``streaming``  Structured Streaming versions of the feed, staging and ingest jobs

All times are UTC; build sessions with :func:`feedwright.session.build_session` or set
``spark.sql.session.timeZone=UTC`` yourself.
"""

__version__ = "0.1.0"
