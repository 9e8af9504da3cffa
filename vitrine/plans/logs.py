"""Jobs and reports for app logs: ingestion, filtering, archiving and error analysis."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.log_layouts import LogLayout
from vitrine.functions.log_records import is_error
from vitrine.functions.times import period_start
from vitrine.operators import logs
from vitrine.operators.skew import join_lookup
from vitrine.sources.archive import add_to_archive, read_archive, read_periods
from vitrine.sources.log_tails import SPLIT_BYTES, poll_logs
from vitrine.sources.process_output import read_output
from vitrine.sources.tables import SCHEMAS, read_table, fingerprint_inputs, write_table
from vitrine.sources.text_files import read_text_files
from vitrine.sources.text_logs import read_logs, write_logs
from vitrine.storage import exists, new_folder, scratch_scope, stage, write_bytes

RECORD_KEY = ("file_id", "line_no")
PIPE_LOG_FORMAT = "%(levelname)s|%(asctime)s|%(module)s:%(lineno)d|%(message)s"
DAY_FIRST_TIME_FORMAT = "%d.%m.%Y %H:%M:%S"


def collect_logs(spark: SparkSession, log_folder: str, output_folder: str) -> DataFrame:
    """Load rotated logs, such as ``app.log.2024-03-01_02``, from a folder. Overwrites and returns ``log_files``.

    ``file_id`` is a hash of the path and modification time, so it is stable across runs. Active
    files, named ``app.log``, are skipped until they have been rotated; use ``tail_logs`` to
    follow those.
    """
    files = read_text_files(spark, log_folder, "%.log.%").select(
        F.xxhash64("path", "modified_at").alias("file_id"),
        F.regexp_extract("file_name", r"(?s)(.*)\.log\.", 1).alias("app_name"),
        "file_name",
        "modified_at",
        F.col("text").alias("content"),
    )
    return write_table(files, output_folder, "log_files")


def tail_logs(
    spark: SparkSession,
    log_folder: str,
    output_folder: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Ingest the log lines written under a folder since the last run. Appends to and returns ``lines``.

    An app writes to ``app.log``, which rotation renames or copies to a permanent name like ``app.log.2024-03-01_02``.
    The rotated log keeps its ``file_id`` and ``line_no`` sequence. A null ``line`` marks the end of a log that was
    rotated, deleted or overwritten. Partial lines are deferred until complete, and gzip files are skipped.

    ``lines`` is the source for ``vitrine.streaming.live_logs``. Duplicates occur only after a failed run, and that job
    deduplicates them. Do not run concurrently on the same output folder: its ``cursors`` track each log's read offset.
    """
    poll_logs(spark, log_folder, output_folder, split_bytes)
    return spark.read.schema(SCHEMAS["log_lines"]).parquet(f"{output_folder}/lines")


def index_output(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load each app's full output, a single text file of any size, line by line. Overwrites and returns ``lines``.

    Files are named like ``my-app.log`` or ``app=my-app.out.gz``. Characters not allowed in file names are
    URL-encoded, e.g. ``%2F``. See ``read_output`` for the output columns.
    """
    # Spark reports the file path as a URI, which adds a second layer of URL encoding.
    file_name = _url_decode(F.substring_index("file", "/", -1))
    app_name = _url_decode(
        F.regexp_replace(file_name, r"\Aapp=|(?:\.(?:log|out|txt))?(?:\.gz)?\z", "")
    )
    with scratch_scope(spark):
        lines = read_output(spark, input_folder, app_name.alias("app_name"))
        return write_table(lines, output_folder, "lines")


def archive_logs(
    files: DataFrame,
    output_folder: str,
    period: timedelta = logs.HOUR,
    backup_count: int = logs.BACKUP_COUNT,
    threshold: str = "INFO",
) -> DataFrame:
    """Archive records at or above the ``threshold`` level. Returns an archive summary per app and period.

    Adds to ``archive``, which is retained indefinitely. Overwrites the ``summary`` and ``live`` tables; ``live``
    holds the records of each app's latest period and the ``backup_count`` periods before it.
    Only the affected and live hours are read from the archive, unless the previous run failed.
    """
    filtered = logs.with_period(
        logs.filter_by_level(logs.parse_files(files), threshold), period
    )
    records = stage(filtered.drop("modified_at"), "records")
    archive_path = f"{output_folder}/archive"
    spark = files.sparkSession
    period_key = ["app_name", "period"]
    has_valid_summary = _check_and_invalidate_summary(spark, f"{output_folder}/summary")
    needs_full_refresh = exists(spark, archive_path) and not has_valid_summary
    affected = add_to_archive(records, archive_path, RECORD_KEY)
    affected = (
        read_archive(spark, archive_path, records.schema)
        if needs_full_refresh
        else affected
    )

    updated_stats = affected.groupBy(*period_key).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_if(is_error(F.col("level"))).alias("n_errors"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    period_stats = updated_stats = stage(updated_stats, "periods")
    if has_valid_summary:
        previous_stats = spark.read.schema(updated_stats.schema).parquet(
            f"{output_folder}/summary"
        )
        period_stats = stage(
            previous_stats.join(updated_stats, period_key, "left_anti").unionByName(
                updated_stats
            ),
            "periods",
        )
    summary = write_table(
        logs.with_retention_flag(period_stats, "app_name", ["period"], backup_count),
        output_folder,
        "summary",
    )

    live_periods = summary.filter("is_live").select(period_key)
    unaffected = read_periods(
        spark,
        archive_path,
        records.schema,
        live_periods.join(updated_stats, period_key, "left_anti"),
    )
    write_table(
        join_lookup(
            affected.unionByName(unaffected),
            live_periods,
            period_key,
            RECORD_KEY,
            "left_semi",
        ),
        output_folder,
        "live",
    )
    return summary


def archive_as_text(
    files: DataFrame,
    output_folder: str,
    layout: str = PIPE_LOG_FORMAT,
    time_format: str = DAY_FIRST_TIME_FORMAT,
    unit: str = "days",
    interval: int = 1,
    at_time: time = time(6, 30),
    backup_count: int = logs.BACKUP_COUNT,
    threshold: str = "INFO",
) -> DataFrame:
    """Write each app's records as text logs in the given layout. Returns all logs, reparsed, with an ``is_live`` flag.

    Logs rotate every ``interval`` seconds, minutes, hours, days or weeks, aligned to ``at_time`` in UTC.
    Adds the typed records to ``records``, then regenerates the affected periods' logs from them under ``logs``.
    Both have a subfolder per layout and rotation schedule. Overwrites ``quarantine`` with records missing a timestamp.
    """
    if unit not in ("seconds", "minutes", "hours", "days", "weeks"):
        raise ValueError(
            f"logs are rotated by seconds, minutes, hours, days or weeks, not {unit!r}"
        )
    log_layout = LogLayout(layout, time_format)
    period_length = timedelta(**{unit: interval})
    offset = timedelta(
        hours=at_time.hour, minutes=at_time.minute, seconds=at_time.second
    )
    config_fingerprint = fingerprint_inputs(
        layout, time_format, period_length.total_seconds(), offset.total_seconds()
    )
    records_path, logs_path = (
        f"{output_folder}/{name}/{config_fingerprint}" for name in ("records", "logs")
    )

    ts = F.col("ts")
    filtered = stage(
        logs.filter_by_level(logs.parse_files(files), threshold).drop(
            "modified_at", "severity"
        ),
        "records",
    )
    write_table(
        filtered.filter(ts.isNull()).withColumn("reason", F.lit("no_time")),
        output_folder,
        "quarantine",
    )
    records = filtered.filter(ts.isNotNull()).withColumn(
        "period", period_start(ts, period_length, offset)
    )
    write_logs(
        add_to_archive(records, records_path, RECORD_KEY),
        logs_path,
        log_layout,
        RECORD_KEY,
    )

    apps = (
        read_archive(files.sparkSession, records_path, records.schema)
        .select("app_name")
        .distinct()
    )
    parsed = stage(read_logs(apps, logs_path, log_layout), "parsed")
    return logs.with_retention_flag(
        parsed, "app_name", ["period", "record_no"], backup_count
    )


def parse_logs(
    files: DataFrame,
    output_folder: str,
    layout: str = PIPE_LOG_FORMAT,
    time_format: str = DAY_FIRST_TIME_FORMAT,
) -> DataFrame:
    """Parse log files using the given layout. Overwrites and returns the ``parsed`` table."""
    return write_table(
        logs.parse_by_layout(files, LogLayout(layout, time_format)),
        output_folder,
        "parsed",
    )


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files as ordered, stripped lines."""
    return logs.explode_lines(_read_log_files(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files into typed records, preserving multiline messages."""
    return logs.parse_files(_read_log_files(spark, data_dir)).drop("modified_at")


def log_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records at level INFO and above, keeping only errors from noisy modules."""
    records = logs.filter_by_level(logs.parse_files(_read_log_files(spark, data_dir)))
    return records.select(*RECORD_KEY, "level", "severity", "module", "message")


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from each app's current hour and three backup hours. Nothing is deleted."""
    records = logs.with_period(logs.parse_files(_read_log_files(spark, data_dir)))
    parsed = stage(
        records.select(*RECORD_KEY, "app_name", "period", "message"), "records"
    )
    return (
        logs.with_retention_flag(parsed, "app_name", RECORD_KEY)
        .filter("is_live")
        .drop("is_live")
    )


def log_error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's top five code locations by error count."""
    return logs.error_hotspots(_read_log_files(spark, data_dir))


def app_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``archive_logs`` with a new output folder."""
    return archive_logs(_read_log_files(spark, data_dir), new_folder(spark, "app-logs"))


def custom_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``archive_as_text`` with a new output folder."""
    archived = archive_as_text(
        _read_log_files(spark, data_dir), new_folder(spark, "text-logs")
    )
    fields = ("ts", "level", "module", "lineno", "message")
    return archived.select(
        "app_name", "period", "record_no", "record", *fields, "is_live"
    )


def _check_and_invalidate_summary(spark: SparkSession, summary_path: str) -> bool:
    """Return whether the summary is in sync with the archive, and mark it stale until it is overwritten."""
    stale_marker_path = f"{summary_path}/_BEHIND"
    is_current = exists(spark, f"{summary_path}/_SUCCESS") and not exists(
        spark, stale_marker_path
    )
    if is_current:
        write_bytes(spark, stale_marker_path, b"")
    return is_current


def _read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def _url_decode(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
