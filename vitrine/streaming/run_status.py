"""Track each run's status from the stream of relay output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import relay_lines
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.text import strip
from vitrine.operators.relay import first_signals, signal_columns
from vitrine.streaming.sinks import StreamJob
from vitrine.streaming.tables import KeyedTable, arrival_order

STATUS_SCHEMA = "run_id bigint, status string, started_seq bigint, fatal_seq bigint, failure string, since bigint"


class RunStatus(StreamJob):
    """Maintains each run's status (``pending``, ``started`` or ``failed``) in the ``status`` table."""

    def start(self, lines: DataFrame, launches: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of relay lines, looking up each run's mode in the static ``launches``.

        A run's state holds its first signals for both modes and its earliest arrival order (``since``), which places it
        in the same partition as runs first seen around the same time. The mode is joined after aggregation, on one row
        per changed run, so the lines of a high-volume run are never shuffled to a single task.
        """
        line = F.col("line")
        ssh_line = F.when(
            ~relay_lines.is_ssh_noise(line),
            relay_lines.clean_ssh(line, url=F.lit(None)),
        )
        signals_df = (
            lines.withColumn(
                "line",
                evaluate_once(
                    F.when(relay_lines.may_contain_status(line), strip(line))
                ),
            )
            .withColumns({"native": relay_lines.clean_native(line), "ssh": ssh_line})
            .withColumn("since", arrival_order(F.col("logged_at")))
            .groupBy("run_id")
            .agg(
                F.min("since").alias("since"),
                *(first_signals(F.col(mode)).alias(mode) for mode in ("native", "ssh")),
            )
        )
        ssh_runs_df = launches.filter(F.col("mode") == "ssh").select("run_id", "mode")
        mode_signals = F.when(F.col("mode").isNotNull(), F.col("ssh")).otherwise(
            F.col("native")
        )
        status = (
            F.when(F.col("fatal_seq").isNotNull(), "failed")
            .when(F.col("started_seq").isNotNull(), "started")
            .otherwise("pending")
        )

        def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
            runs_df = batch_df.join(ssh_runs_df, "run_id", "left").select(
                "run_id", "since", *signal_columns(mode_signals)
            )
            self._status.upsert(
                runs_df.withColumn("status", status).drop("came_up_at"), batch_id
            )

        return [self._each_batch(signals_df, "status", upsert_status)]

    def read(self) -> DataFrame:
        """Return one row per run that has logged at least one line."""
        return self._status.read().drop("since")

    @property
    def _status(self) -> KeyedTable:
        return self._keyed("status", STATUS_SCHEMA, ["run_id"], ["since", "run_id"])
