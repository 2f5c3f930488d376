"""Spark-native processing of daily weather-station measurements.

The package turns raw wide station-day records into typed observations, flags
extreme values against rule sets, derives per-series signals (rolling means,
deviation, severity, streaks), builds a star schema with marts and reports, and
keeps Parquet tables current through repeatable upserts, in batch or with
Structured Streaming.

Layout:

- ``functions``: column builders (date parsing, value parsing, calendar keys).
- ``sources``: table readers with declared schemas, JSON page decoding, the
  reference threshold list and a paged web-service data source.
- ``operators``: DataFrame -> DataFrame transforms (parsing, deduplication,
  rules, series signals, star schema, quality checks).
- ``sinks``: CSV, Parquet snapshot, lake layout and upsert writers.
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: the landed-page stream and its stateful follow-ups.
"""

__version__ = "0.1.0"
