"""Streaming jobs that store and label feedback as it is submitted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.times import utc_date
from vitrine.operators.sentiment import NEGATIVE, POSITIVE, SentimentModel
from vitrine.plans.feedback import FEEDBACK_SCHEMA, feedback_columns
from vitrine.sources.catalog import ensure_table
from vitrine.streaming.sinks import StreamJob
from vitrine.streaming.tables import AppendTable, KeyedTable

LABEL_SCHEMA = "post_id bigint, day date, label string"
TOTALS_SCHEMA = (
    "day date, n_posts bigint, n_blank bigint, n_positive bigint, n_negative bigint"
)


@dataclass(frozen=True, kw_only=True)
class FeedbackAppend(StreamJob):
    """Appends each post exactly once to the named ``table``.

    Readers only see files committed by the stream, so it must be the table's only writer.
    """

    table: str

    def start(self, posts: DataFrame) -> list[StreamingQuery]:
        """Create the table if it does not exist, and start streaming posts into it."""
        self._ensure_table()
        rows = posts.select("post_id", *feedback_columns())
        return [self._writer(rows, "feedback").toTable(self.table, format="parquet")]

    def read(self) -> DataFrame:
        """Return all stored posts."""
        self._ensure_table()
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def _ensure_table(self) -> None:
        ensure_table(
            self.spark,
            self.table,
            f"post_id bigint, {FEEDBACK_SCHEMA}",
            f"{self.folder}/feedback",
        )


class FeedbackSentiment(StreamJob):
    """Appends each post's sentiment label to the ``labels`` table, and maintains daily counts in ``totals``."""

    def start(self, posts: DataFrame, model_folder: str) -> list[StreamingQuery]:
        """Start labelling a stream of posts with the saved sentiment model, which is loaded once."""
        labelled = SentimentModel.load(self.spark, model_folder).with_label(posts)
        rows = labelled.select(
            "post_id", utc_date(F.col("submitted_at")).alias("day"), "label"
        )
        return [self._each_batch(rows, "labels", self._record)]

    def read(self) -> DataFrame:
        """Return post counts by label for each UTC day."""
        return self._totals.read()

    @property
    def labels(self) -> AppendTable:
        """The append-only table of per-post labels."""
        return AppendTable(self.spark, f"{self.folder}/labels", LABEL_SCHEMA)

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        label = F.col("label")
        count_conditions = {
            "n_posts": F.lit(True),
            "n_blank": label.isNull(),
            "n_positive": label == POSITIVE,
            "n_negative": label == NEGATIVE,
        }

        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy("day")
                .agg(*(F.sum(name).alias(name) for name in count_conditions))
            )

        self.labels.append(batch, batch_id)
        counts = batch.groupBy("day").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        self._totals.upsert(counts, batch_id, merge_counts)

    @property
    def _totals(self) -> KeyedTable:
        return self._keyed("totals", TOTALS_SCHEMA, ["day"], ["unix_date(day)"])
