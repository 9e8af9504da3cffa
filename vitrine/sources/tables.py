"""Readers and writers for the service's Parquet tables and job output tables."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.storage import claim_table

FILES_PER_BATCH = 1000

SCHEMAS = {
    "launches": (
        "run_id bigint, started_at timestamp, workspace_id bigint, workspace_url string, "
        "user_email string, login string, app_name string, subdomain string, is_sso boolean, "
        "is_secret boolean, mode string, app_host string, warehouse_glob string, ignore_case boolean, "
        "serverless_only boolean, base_path string, index_html string"
    ),
    "relay_lines": "run_id bigint, seq bigint, logged_at timestamp, line string",
    "log_files": "file_id bigint, app_name string, file_name string, modified_at timestamp, content string",
    "log_lines": "file_id bigint, app_name string, line_no bigint, line string, collected_at timestamp",
    "warehouses": (
        "warehouse_id bigint, workspace_id bigint, list_pos int, name string, hostname string, "
        "http_path string, serverless boolean"
    ),
    "pickups": "pickup_id bigint, date_time string, lat double, lon double, base string",
    "csv_files": "upload_id bigint, file_name string, uploaded_at timestamp, content string",
    "points": "point_id bigint, plot_id bigint, pos bigint, x double, y double, size double, color string",
    "selections": (
        "selection_id bigint, plot_id bigint, view_no int, made_at timestamp, kind string, "
        "box struct<x0: double, y0: double, x1: double, y1: double>, "
        "polygon array<struct<x: double, y: double>>, indices array<bigint>"
    ),
    "feedback_posts": (
        "post_id bigint, email string, feedback string, submitted_at timestamp, sentiment string"
    ),
    "passages": "passage_id bigint, corpus_id bigint, text string, embedding array<float>",
    "questions": (
        "question_id bigint, corpus_id bigint, asked_at timestamp, text string, embedding array<float>"
    ),
    "chat_turns": "conv_id bigint, turn bigint, sent_at timestamp, role string, text string, is_reset boolean",
    "served_files": (
        "served_id bigint, run_id bigint, served_at timestamp, base_path string, path string, "
        "content_type string, content string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, folder_per: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the Parquet table ``name`` inside ``folder``, and read it back."""
    path = claim_table(rows.sparkSession, folder, name)
    rows.write.partitionBy(*folder_per).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_files(rows: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Append ``rows`` to the Parquet table at ``path``, partitioned by the ``folder_per`` columns."""
    # Writes share a staging directory by default, so this one would also commit files left behind by a killed write.
    staging_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    rows.write.options(**staging_options).partitionBy(*folder_per).mode(
        "append"
    ).parquet(path)


def write_tables(
    folder: str, tables: Mapping[str, DataFrame], folder_per: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Run ``write_table`` for several tables concurrently, so that small ones do not leave cores idle."""
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_table),
                df,
                folder,
                name,
                folder_per,
            )
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def fingerprint_inputs(*inputs: DataFrame | str | bytes | float) -> str:
    """Return a fingerprint that changes with any setting or table content, but is independent of row order."""

    def compute_checksum(rows: DataFrame) -> tuple:
        return tuple(
            rows.agg(
                F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20)"))
            ).first()
        )

    components = [
        compute_checksum(value) if isinstance(value, DataFrame) else value
        for value in inputs
    ]
    return f"v{hashlib.sha256(repr(components).encode()).hexdigest()[:24]}"
