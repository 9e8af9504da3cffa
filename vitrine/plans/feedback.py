"""Jobs and reports for the review app: catalog tables and sentiment analysis of user feedback."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.prompts import render_template
from vitrine.functions.text import join_with_space, has_text
from vitrine.functions.times import format_utc
from vitrine.models import Classifier
from vitrine.operators.inference import with_label
from vitrine.operators.sentiment import SentimentModel, cross_validate
from vitrine.operators.skew import repartition_if_small
from vitrine.sources import catalog, csv_records
from vitrine.sources.tables import SCHEMAS, read_table, write_table, write_tables
from vitrine.storage import new_folder, scratch_scope, stage

FEEDBACK_SCHEMA = "email string, feedback string, datetime string"
EXPORT_SCHEMA = SCHEMAS["feedback_posts"]


def feedback_columns() -> list[Column]:
    """Return the columns that map a post to the feedback schema, with its timestamp as a UTC string."""
    return [
        F.col("email"),
        F.col("feedback"),
        format_utc(F.col("submitted_at")).alias("datetime"),
    ]


def set_up_tables(
    pickups: DataFrame, database: str, location: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the example table ``trips`` and create ``feedback`` if it does not exist. Returns both."""
    spark = pickups.sparkSession
    catalog.ensure_database(spark, database, location)
    trips = catalog.snapshot_table(pickups, f"{database}.trips", "pickup_id")
    return trips, catalog.ensure_table(spark, f"{database}.feedback", FEEDBACK_SCHEMA)


def submit_feedback(posts: DataFrame, table_name: str) -> DataFrame:
    """Append ``posts`` to a feedback table, creating it if needed, and return the full table."""
    catalog.ensure_table(posts.sparkSession, table_name, FEEDBACK_SCHEMA)
    return catalog.append_rows(posts.select(feedback_columns()), table_name)


def run_review_app(
    pickups: DataFrame, posts: DataFrame, database: str, location: str | None = None
) -> DataFrame:
    """Set up the app's two tables in ``database`` and append ``posts``. Returns all stored feedback."""
    set_up_tables(pickups, database, location)
    return submit_feedback(posts, f"{database}.feedback")


def import_csv(
    spark: SparkSession,
    csv_file: str,
    output_folder: str,
    schema: str = EXPORT_SCHEMA,
    max_record_bytes: int = csv_records.MAX_RECORD_BYTES,
) -> DataFrame:
    """Import a CSV export of any size, allowing multiline fields and unescaped quotes. Returns ``records``.

    Overwrites two tables: ``records``, typed by ``schema`` with a 1-based ``record_no`` in file order, and
    ``quarantine``, with each invalid record's raw text, record number, line number and rejection reason.
    """
    parsed_schema = StructType.fromDDL(schema)
    reason = F.col("reason")
    with scratch_scope(spark):
        records = csv_records.validate_and_drop_headers(
            csv_records.read_records(spark, csv_file, max_record_bytes),
            parsed_schema.names,
        )
        validated = csv_records.with_values(records, parsed_schema)
        validated = stage(
            validated.withColumn("record", F.when(reason.isNotNull(), F.col("record"))),
            "csv-records",
        )
        tables = {
            "records": validated.filter(reason.isNull()).select(
                "record_no", "values.*"
            ),
            "quarantine": validated.filter(reason.isNotNull()).drop("values"),
        }
        return write_tables(output_folder, tables)["records"]


def fit_sentiment(posts: DataFrame, model_folder: str) -> None:
    """Fit the sentiment model on the labelled posts and save it."""
    SentimentModel.fit(repartition_if_small(posts), model_folder)


def label_feedback(
    posts: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Label ``posts`` with a saved sentiment model. Overwrites and returns the ``labels`` table."""
    return _write_labels(
        SentimentModel.load(posts.sparkSession, model_folder).with_label(
            repartition_if_small(posts)
        ),
        output_folder,
    )


def classify_feedback(
    posts: DataFrame, load_model: Callable[[], Classifier], output_folder: str
) -> DataFrame:
    """Label ``posts`` with any pretrained classifier. Overwrites and returns the ``labels`` table."""
    return _write_labels(
        with_label(repartition_if_small(posts), "label", F.col("feedback"), load_model),
        output_folder,
    )


def evaluate_sentiment(
    posts: DataFrame, output_folder: str, n_folds: int = 5
) -> DataFrame:
    """Cross-validate the sentiment model. Returns each post's out-of-fold prediction.

    Overwrites the ``predictions`` table and the per-fold ``accuracy`` and ``confusion`` tables.
    """
    held_out = cross_validate(repartition_if_small(posts), n_folds).select(
        "post_id", "sentiment", "fold", "predicted"
    )
    predictions = write_table(held_out, output_folder, "predictions")
    is_correct = (F.col("predicted") == F.col("sentiment")).cast("int")
    metrics = {
        "accuracy": predictions.groupBy("fold").agg(
            F.count("*").alias("n_posts"), F.avg(is_correct).alias("accuracy")
        ),
        "confusion": predictions.groupBy("fold", "sentiment", "predicted").agg(
            F.count("*").alias("n_posts")
        ),
    }
    write_tables(output_folder, metrics)
    return predictions


def trips_feedback_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_review_app`` in a new database."""
    return run_review_app(
        read_table(spark, data_dir, "pickups"),
        _read_posts(spark, data_dir),
        catalog.new_database(spark),
    )


def feedback_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``submit_feedback`` in a new database."""
    return submit_feedback(
        _read_posts(spark, data_dir), f"{catalog.new_database(spark)}.feedback"
    )


def table_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feedback table after a simulated app restart. Repeating ``ensure_table`` preserves stored posts."""
    table_name = f"{catalog.new_database(spark)}.feedback"
    submit_feedback(_read_posts(spark, data_dir), table_name)
    return catalog.ensure_table(spark, table_name, FEEDBACK_SCHEMA)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the pickups table in the catalog and read it by name."""
    return catalog.register_table(
        spark, f"{catalog.new_database(spark)}.pickups", f"{data_dir}/pickups.parquet"
    )


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the first 100 orders into an example table and read it back by name."""
    orders = read_table(spark, data_dir, "orders")
    return catalog.snapshot_table(
        orders, f"{catalog.new_database(spark)}.orders_example", "o_orderkey"
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each post's submission time as a UTC string with second precision."""
    return _read_posts(spark, data_dir).select(
        "post_id", format_utc(F.col("submitted_at")).alias("datetime")
    )


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each post's email and feedback, and render its acknowledgement message."""
    feedback = F.col("feedback")
    return _read_posts(spark, data_dir).select(
        "post_id",
        join_with_space(F.col("email"), feedback).alias("combined"),
        render_template("Received: {feedback}", feedback=feedback).alias("receipt"),
    )


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``fit_sentiment`` and then ``label_feedback`` with a new output folder."""
    posts = _read_posts(spark, data_dir)
    folder = new_folder(spark, "sentiment")
    fit_sentiment(posts, folder)
    return label_feedback(posts, folder, folder)


def sentiment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``evaluate_sentiment`` with a new output folder."""
    return evaluate_sentiment(
        _read_posts(spark, data_dir), new_folder(spark, "sentiment-folds")
    )


def _write_labels(labelled_posts: DataFrame, output_folder: str) -> DataFrame:
    labels = labelled_posts.select(
        "post_id", has_text(F.col("feedback")).alias("has_text"), "label"
    )
    return write_table(labels, output_folder, "labels")


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_posts")
