"""Validate and ingest CSV files as they are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import uploads as ops
from vitrine.streaming.sinks import StreamJob
from vitrine.streaming.tables import AppendTable

SCHEMAS = {
    "cells": "upload_id bigint, record_no bigint, col_no int, column_name string, value string",
    "quarantine": "upload_id bigint, reason string, record_no bigint, fields array<string>",
    "register": "upload_id bigint, status string, n_columns int, n_records bigint, n_rejected bigint",
}


class UploadIngestion(StreamJob):
    """Writes plottable uploads to ``cells``, rejects to ``quarantine`` and every upload's status to ``register``."""

    def start(self, files: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of uploaded files."""
        return [
            self._each_batch(
                ops.require_plot_columns(ops.parse_uploads(files)),
                "uploads",
                self._load,
            )
        ]

    def read(self) -> DataFrame:
        """Return the ``register`` table, with one row per upload."""
        return self.table("register").read()

    def table(self, name: str) -> AppendTable:
        """Return one of the job's three output tables by name."""
        return AppendTable(self.spark, f"{self.folder}/{name}", SCHEMAS[name])

    def _load(self, uploads_df: DataFrame, batch_id: int) -> None:
        self.table("cells").append(ops.explode_cells(uploads_df), batch_id)
        self.table("quarantine").append(
            ops.get_quarantine_records(uploads_df), batch_id
        )
        # Write the register last so that any upload it lists as loaded is already readable.
        self.table("register").append(ops.register(uploads_df), batch_id)
