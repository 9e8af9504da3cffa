"""Track each linked view's current selection from the stream of selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrine.operators.selections import get_latest_selections, with_selected_count
from vitrine.sources.buckets import collect_bucket_ids, by_bucket, read_buckets
from vitrine.sources.tables import write_table
from vitrine.storage import stage
from vitrine.streaming.sinks import StreamJob
from vitrine.streaming.tables import KeyedTable, arrival_order

POINT_SCHEMA = "point_id bigint, plot_id bigint, pos bigint, x double, y double"
VIEW_SCHEMA = "plot_id bigint, view_no int, selection_id bigint, kind string, n_selected bigint, since bigint"


class SelectionState(StreamJob):
    """Maintains each view's latest selection and selected point count in the ``views`` table."""

    def start(self, selections: DataFrame, points: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of selections against static ``points``, recounting only the views that changed.

        On first start, the points are written partitioned by a hash bucket of the plot ID. Each batch reads only the
        buckets it needs.
        """

        def save_points(folder: str, n_buckets: int) -> None:
            typed_df = points.to(StructType.fromDDL(POINT_SCHEMA))
            write_table(
                by_bucket(typed_df, ["plot_id"], n_buckets),
                folder,
                "points",
                ["bucket"],
            )

        plots_path, n_buckets = self._saved_once("plots", points, save_points)

        def upsert_views(batch_df: DataFrame, batch_id: int) -> None:
            buckets = collect_bucket_ids(batch_df, ["plot_id"], n_buckets)
            counts_df = with_selected_count(
                batch_df,
                read_buckets(self.spark, f"{plots_path}/points", POINT_SCHEMA, buckets),
            )
            views_df = counts_df.select(
                "plot_id", "view_no", "selection_id", "kind", "n_selected", "since"
            )
            self._views.upsert(stage(views_df, "views"), batch_id)

        events_df = selections.withColumn("since", arrival_order(F.col("made_at")))
        return [
            self._each_batch(
                get_latest_selections(events_df, F.min("since").alias("since")),
                "views",
                upsert_views,
            )
        ]

    def read(self) -> DataFrame:
        """Return one row per plot and view."""
        return self._views.read().drop("since")

    @property
    def _views(self) -> KeyedTable:
        return self._keyed(
            "views",
            VIEW_SCHEMA,
            ["plot_id", "view_no"],
            ["since", "plot_id", "view_no"],
        )
