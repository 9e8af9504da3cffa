"""Read and write a directory of text logs, one per app and period.

A log is a series of files named ``<app>.log.<period>.<part>``, each with a bounded number of records, so the log
of a high-volume app is written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.log_layouts import LogLayout
from vitrine.functions.log_records import split_records
from vitrine.functions.times import format_utc
from vitrine.operators.logs import with_fields
from vitrine.operators.ordering import with_running_total
from vitrine.sources.text_files import read_text_files, write_text_files
from vitrine.storage import stage

RECORDS_PER_PART = 20_000


def write_logs(
    records: DataFrame,
    folder: str,
    layout: LogLayout,
    order: Sequence[str],
    records_per_part: int = RECORDS_PER_PART,
) -> None:
    """Write one log per ``app_name`` and ``period`` in ``records``, sorted by ``ts`` and then ``order``.

    An existing log is overwritten, so ``records`` must include all of its previous records.
    """
    log_key = ["app_name", "period"]
    formatted = records.select(
        *log_key,
        *order,
        F.unix_micros("ts").alias("micros"),
        layout.format().alias("text"),
    )
    # A block of 2**26 microseconds spans about a minute.
    numbered = with_running_total(
        formatted, "record_no", F.lit(1), log_key, ["micros", *order], block_bits=26
    )
    parts = numbered.groupBy(
        *log_key, F.floor((F.col("record_no") - 1) / records_per_part).alias("part")
    ).agg(F.sort_array(F.collect_list(F.struct("record_no", "text"))).alias("records"))
    period = F.translate(format_utc(F.col("period")), " :", "_-")
    file_name = F.format_string(
        "%s.log.%s.%06d", _safe_name(F.col("app_name")), period, "part"
    )
    text = F.concat(F.array_join("records.text", "\n"), F.lit("\n"))
    write_text_files(
        parts.select(file_name.alias("file_name"), text.alias("text")), folder
    )


def read_logs(apps: DataFrame, folder: str, layout: LogLayout) -> DataFrame:
    """Parse the logs of the distinct ``app_name``s in ``apps``, with a 1-based ``record_no`` within each log."""
    name_parts = F.split("file_name", r"\.")
    files = read_text_files(apps.sparkSession, folder, "%.log.%").select(
        "file_name", split_records(F.col("text"), layout.fits)["text"].alias("records")
    )
    files = stage(files.withColumn("n_records", F.size("records")), "logs")

    period = F.regexp_replace(
        name_parts[2], r"_(\d\d)-(\d\d)-(\d\d)", "T$1:$2:$3Z"
    ).cast("timestamp")
    part_window = Window.partitionBy("app_name", "period").orderBy(
        name_parts[3].cast("bigint")
    )
    part_offsets = (
        files.drop("records")
        .join(apps, name_parts[0] == _safe_name(F.col("app_name")))
        .withColumn("period", period)
        .withColumn(
            "n_before", F.sum("n_records").over(part_window) - F.col("n_records")
        )
    )
    records = files.join(part_offsets, "file_name").select(
        "app_name", "period", "n_before", F.posexplode("records").alias("at", "record")
    )
    record_no = (F.col("n_before") + F.col("at") + 1).alias("record_no")
    return with_fields(
        records.select("app_name", "period", record_no, "record"), layout
    )


def _safe_name(app_name: Column) -> Column:
    """Sanitize an app name for any file system, appending a hash to keep it unique."""
    slug = F.left(F.regexp_replace(app_name, "[^A-Za-z0-9]+", "-"), F.lit(40))
    return F.concat_ws(
        "-", slug, F.left(F.sha2(app_name.cast("binary"), 256), F.lit(24))
    )
