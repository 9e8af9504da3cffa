"""Aggregate a stream of pickups into hourly counts for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.histograms import HOURS_PER_DAY
from vitrine.operators.pickups import with_time, get_invalid_time_rows
from vitrine.streaming.sinks import StreamJob
from vitrine.streaming.tables import KeyedTable


class HourlyPickups(StreamJob):
    """Maintains 24 hourly counts per day in ``by_hour`` and writes rows without a valid timestamp to ``quarantine``."""

    def start(self, pickups: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of raw pickups. The state is one row per day."""
        timestamped_df = with_time(pickups)
        hourly_counts = F.array(
            *(F.count_if(F.col("hour") == hour) for hour in range(HOURS_PER_DAY))
        )
        hourly_df = (
            timestamped_df.filter(F.col("ts").isNotNull())
            .select(F.col("ts").cast("date").alias("day"), F.hour("ts").alias("hour"))
            .groupBy("day")
            .agg(hourly_counts.alias("counts"))
            .select("day", F.posexplode_outer("counts").alias("hour", "n"))
        )
        return [
            self._each_batch(hourly_df, "by_hour", self._by_hour.upsert),
            self._append(get_invalid_time_rows(timestamped_df), "quarantine"),
        ]

    def read(self) -> DataFrame:
        """Return 24 rows for each day with at least one pickup."""
        return self._by_hour.read()

    @property
    def _by_hour(self) -> KeyedTable:
        return self._keyed(
            "by_hour",
            "day date, hour int, n bigint",
            ["day", "hour"],
            ["unix_date(day)", "hour"],
        )
