"""metermart: a Spark-native batch and streaming engine for taxi meter trip records.

Raw meter exports (two header versions), a live trip feed and raw CSV text lines are
landed, given a fixed staged schema, checked, deduplicated, validated against financial,
business, time and location rules, enriched with duration and revenue features and
aggregated into an hourly Parquet mart that dashboard reports read for any date range.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans the whole job; only writers and the quality gate trigger actions.
"""

from metermart.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
