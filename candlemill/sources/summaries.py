"""Summary tables that aggregate a large source table and are refreshed incrementally.

A summary is labelled with the last source version it processed. After appends and compactions, only the appended rows
are read. Any other change triggers a full recompute, so the summary is never stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.sources.table import Table, Transform, TableVersion


def union_incremental_summary(
    summary: Table, source: Table, summarize: Transform, version: TableVersion
) -> DataFrame:
    """Summarize the unprocessed rows of ``source`` up to ``version`` and union them with the existing summary.

    Summarizes the whole source version instead if an incremental read isn't possible.
    """
    last_processed = summary.version().label
    appended_df = (
        source.written_since(source.version(int(last_processed)), version)
        if last_processed
        else None
    )
    return (
        summarize(source.read(version))
        if appended_df is None
        else summarize(appended_df).union(summary.read())
    )


def refresh_summary(
    summary: Table,
    source: Table,
    summarize: Transform,
    combine: Transform,
    version: TableVersion | None = None,
) -> DataFrame:
    """Refresh a summary to a version of its source, by default the current one, and return its rows."""
    version = version or source.version()
    if summary.version().label == str(version.number):
        return summary.read()
    return summary.replace(
        combine(union_incremental_summary(summary, source, summarize, version)),
        label=str(version.number),
    ).rows
