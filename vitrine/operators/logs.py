"""Parsing, level filtering, time bucketing and retention for app log files.

Files have ``file_id``, ``app_name``, ``modified_at`` and ``content``, and may be delivered more than
once. Records never span files, so each file is parsed within its own row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import log_records, text
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.log_layouts import LogLayout
from vitrine.functions.times import period_start
from vitrine.operators.ordering import top_per_group
from vitrine.operators.skew import join_lookup, materialize_for_broadcast

HOUR = timedelta(hours=1)
BACKUP_COUNT = 3
# Log level overrides for noisy modules.
NOISY_MODULES = MappingProxyType({"py4j": "ERROR"})


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per stripped line, with a 1-based ``line_no``."""
    lines = _deduplicate_files(files).select(
        "file_id", "app_name", F.posexplode(text.split_lines(F.col("content")))
    )
    return lines.select(
        "file_id",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "app_name",
        text.strip(F.col("col")).alias("line"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into typed records, each with its starting ``line_no``. Also supports streaming input."""
    exploded = F.inline(log_records.split_records(F.col("content")))
    records = (
        _deduplicate_files(files)
        .select("*", exploded)
        .select("file_id", "line_no", "app_name", "modified_at", "text")
    )
    return parse_records(
        records, (F.col("line_no") > 1) | log_records.has_header(F.col("text"))
    )


def parse_records(records: DataFrame, has_header: Column) -> DataFrame:
    """Replace each record's ``text`` with its parsed fields. Without a header, the full text is the ``message``."""
    record = F.col("text")
    fields = log_records.parse_record_fields(F.col("headed"))
    return (
        records.withColumn("headed", evaluate_once(F.when(has_header, record)))
        .withColumns({**fields, "message": F.coalesce(fields["message"], record)})
        .drop("text", "headed")
    )


def parse_by_layout(files: DataFrame, layout: LogLayout) -> DataFrame:
    """Parse files like ``parse_files``, returning each ``record`` with the fields defined by ``layout``."""
    records = F.inline(log_records.split_records(F.col("content"), layout.fits)).alias(
        "line_no", "record"
    )
    return with_fields(
        _deduplicate_files(files).select("file_id", "app_name", records), layout
    )


def with_fields(records: DataFrame, layout: LogLayout) -> DataFrame:
    """Add the parsed fields of each ``record``.

    Continuation lines are appended to ``message``. If the first line does not match the layout, the whole
    record becomes the ``message``.
    """
    record = F.col("record")
    first_line = F.substring_index(record, "\n", 1)
    fields = {
        name: value
        for name, value in layout.fields(F.col("_head")).items()
        if name not in records.columns
    }
    message = F.concat(
        fields.get("message", F.lit("")), F.substr(record, F.length("_head") + 1)
    )
    return (
        records.withColumn(
            "_head", evaluate_once(F.when(layout.fits(first_line), first_line))
        )
        .withColumns({**fields, "message": F.coalesce(message, record)})
        .drop("_head")
    )


def filter_by_level(
    records: DataFrame,
    threshold: str = "INFO",
    overrides: Mapping[str, str] = NOISY_MODULES,
) -> DataFrame:
    """Keep records whose ``severity`` is at least ``threshold``, or their module's level in ``overrides`` if set."""
    unknown_levels = {threshold, *overrides.values()} - set(log_records.SEVERITIES)
    if unknown_levels:
        raise ValueError(f"unknown log levels: {sorted(unknown_levels)}")
    module_levels = [
        F.when(F.col("module") == name, log_records.SEVERITIES[level])
        for name, level in overrides.items()
    ]
    min_severity = F.coalesce(*module_levels, F.lit(log_records.SEVERITIES[threshold]))
    return records.withColumn("severity", log_records.severity(F.col("level"))).filter(
        F.col("severity") >= min_severity
    )


def with_period(records: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Add each record's ``time``, falling back to the file's modification time, and the start of its ``period``."""
    event_time = F.coalesce("ts", "modified_at")
    return records.withColumns(
        {"time": event_time, "period": period_start(event_time, interval)}
    )


def with_retention_flag(
    df: DataFrame,
    source_col: str,
    row_key: Sequence[str],
    backup_count: int = BACKUP_COUNT,
) -> DataFrame:
    """Add ``is_live``, true for each source's latest ``period`` and the ``backup_count`` periods before it.

    Only non-empty periods count, regardless of the gaps between them.
    """
    if backup_count < 0:
        raise ValueError(f"the number of backups cannot be {backup_count}")
    periods = df.select(source_col, "period").distinct()
    latest_periods = top_per_group(
        periods, [source_col], [F.desc("period")], backup_count + 1
    )
    cutoffs = latest_periods.groupBy(source_col).agg(
        F.min("period").alias("_oldest_live")
    )
    return (
        join_lookup(
            df, materialize_for_broadcast(cutoffs), [source_col], salt_by=row_key
        )
        .withColumn("is_live", F.col("period") >= F.col("_oldest_live"))
        .select(*df.columns, "is_live")
    )


def error_hotspots(files: DataFrame, per_app: int = 5) -> DataFrame:
    """Return each app's top code locations ranked by error count, with the latest error message for each."""
    location_cols = ["module", "func", "lineno"]
    error_counts = (
        parse_files(files)
        .filter(log_records.is_error(F.col("level")))
        .groupBy("app_name", *location_cols)
        .agg(
            F.count("*").alias("n_errors"),
            F.max(F.struct("ts", "file_id", "line_no", "message")).alias("last"),
        )
    )
    return top_per_group(
        error_counts, ["app_name"], [F.desc("n_errors"), *location_cols], per_app
    ).select(
        "app_name",
        "rank",
        *location_cols,
        "n_errors",
        F.col("last.ts").alias("last_ts"),
        F.col("last.message").alias("last_message"),
    )


def _deduplicate_files(files: DataFrame) -> DataFrame:
    return files.dropDuplicates(["file_id"])
