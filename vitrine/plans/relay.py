"""Jobs and reports that derive launch outcomes from relay client logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.log_records import format_record
from vitrine.functions.times import period_start
from vitrine.operators import relay
from vitrine.operators.logs import BACKUP_COUNT, HOUR, with_retention_flag
from vitrine.operators.skew import join_lookup, materialize_for_broadcast
from vitrine.sources.archive import add_to_archive, read_archive
from vitrine.sources.tables import read_table, write_table, write_tables
from vitrine.storage import new_folder, stage

# Source location written to each relay log record.
RELAY_LOGGER = "relay.py:follow:1"


def follow_runs(launches: DataFrame, lines: DataFrame, output_folder: str) -> DataFrame:
    """Return each launch's outcome, based on launch validation and its relay logs.

    Overwrites the tables ``outcomes``, ``lines`` (each accepted run's sanitized lines up to and including
    its first fatal line), ``refused_launches`` and ``lines_without_launch``.
    """
    runs_df = stage(
        relay.with_outcome(
            launches, relay.aggregate_run_signals(lines, launches)
        ).select(
            "run_id",
            "mode",
            "url",
            "refusal",
            "reason",
            "outcome",
            "started_seq",
            "fatal_seq",
        ),
        "runs",
    )
    is_refused = F.col("refusal").isNotNull()
    unmatched_runs_df = materialize_for_broadcast(
        lines.select("run_id").distinct().join(runs_df, "run_id", "left_anti")
    )
    tables = {
        "lines": relay.get_lines_for_runs(lines, runs_df.filter(~is_refused)),
        "refused_launches": runs_df.filter(is_refused).select(
            "run_id", "outcome", "reason"
        ),
        "lines_without_launch": join_lookup(
            lines, unmatched_runs_df, ["run_id"], ["seq"], "left_semi"
        ).distinct(),
    }
    line_counts_df = (
        write_tables(output_folder, tables)["lines"]
        .groupBy("run_id")
        .agg(F.count("*").alias("n_lines"))
    )
    outcomes_df = runs_df.join(line_counts_df, "run_id", "left").fillna(0, ["n_lines"])
    columns = ("run_id", "outcome", "url", "n_lines", "started_seq", "fatal_seq")
    return write_table(outcomes_df.select(*columns), output_folder, "outcomes")


def rotate_relay_logs(
    launches: DataFrame,
    lines: DataFrame,
    output_folder: str,
    period: timedelta = HOUR,
    backup_count: int = BACKUP_COUNT,
) -> DataFrame:
    """Archive each run's sanitized output as log records and return the archive with a retention flag.

    Appends to ``archive`` and overwrites the ``quarantine`` table with lines that have no timestamp.
    """
    logged_at = F.col("logged_at")
    sanitized_df = stage(relay.lines_until_fatal(lines, launches), "lines")
    write_table(
        sanitized_df.filter(logged_at.isNull()).withColumn("reason", F.lit("no_time")),
        output_folder,
        "quarantine",
    )
    records_df = sanitized_df.filter(logged_at.isNotNull()).select(
        "run_id",
        "seq",
        period_start(logged_at, period).alias("period"),
        format_record(logged_at, F.col("line"), "INFO", RELAY_LOGGER).alias("record"),
    )
    path = f"{output_folder}/archive"
    add_to_archive(records_df, path, ["run_id", "seq"])
    return with_retention_flag(
        read_archive(lines.sparkSession, path, records_df.schema),
        "run_id",
        ["seq"],
        backup_count,
    )


def log_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize relay logs for display: remove source locations and banners, and show the app's public URL."""
    return relay.sanitize_lines(
        _read_relay_lines(spark, data_dir).drop("logged_at"),
        _read_launches(spark, data_dir),
    )


def log_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag relay log lines that indicate a successful start, a name conflict or a visitor error."""
    return relay.classify_lines(
        _read_relay_lines(spark, data_dir), _read_launches(spark, data_dir)
    )


def log_until_fatal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's sanitized lines up to and including its first fatal line."""
    return relay.lines_until_fatal(
        _read_relay_lines(spark, data_dir), _read_launches(spark, data_dir)
    ).drop("logged_at")


def relay_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``follow_runs`` with a new output folder."""
    return follow_runs(
        _read_launches(spark, data_dir),
        _read_relay_lines(spark, data_dir),
        new_folder(spark, "run-outcomes"),
    )


def relay_log_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rotate_relay_logs`` with a new output folder."""
    return rotate_relay_logs(
        _read_launches(spark, data_dir),
        _read_relay_lines(spark, data_dir),
        new_folder(spark, "relay-logs"),
    )


def relay_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate launch outcomes and startup latency by day and connection mode."""
    return relay.daily_outcomes(
        _read_launches(spark, data_dir), _read_relay_lines(spark, data_dir)
    )


def _read_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "launches")


def _read_relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_lines")
