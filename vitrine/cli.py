"""Command-line interface: ``python -m vitrine <job> --option value ...``.

Each job's options are derived from its function signature. Pass tables as Parquet paths,
models as ``package.module:loader``, durations in minutes and generation options as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import time, timedelta
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.upload_plots import Box
from vitrine.plans import (
    chat,
    corpus,
    corpus_index,
    feedback,
    launches,
    logs,
    pickups,
    plots,
    relay,
    search,
    uploads,
)
from vitrine.session import build_session
from vitrine.sources.tables import FILES_PER_BATCH, read_table_stream, write_table
from vitrine.streaming.chat_state import ChatState
from vitrine.streaming.feedback import FeedbackAppend, FeedbackSentiment
from vitrine.streaming.live_logs import LiveLogRecords
from vitrine.streaming.log_archive import LogArchive
from vitrine.streaming.pickups import HourlyPickups
from vitrine.streaming.run_status import RunStatus
from vitrine.streaming.search import QuestionPrompts, TermStatistics
from vitrine.streaming.selections import SelectionState
from vitrine.streaming.sinks import await_queries
from vitrine.streaming.uploads import UploadIngestion


def write_report(
    spark: SparkSession, name: str, data_dir: str, output_folder: str
) -> DataFrame:
    """Run a report (e.g. plots.box_select) on a folder of tables and write a table named after its function."""
    module, _, function = name.rpartition(".")
    report = pkgutil.resolve_name(f"vitrine.plans.{module}:{function}")
    return write_table(report(spark, data_dir), output_folder, function)


BATCH_JOBS: dict[str, Callable] = {
    "report": write_report,
    "publish-pickups": pickups.publish_dashboard,
    "export-selections": plots.export_selections,
    "link-histograms": plots.link_histograms,
    "organize-points": plots.organize_points,
    "select-organized": plots.select_organized,
    "collect-uploads": uploads.collect_uploads,
    "load-cells": uploads.load_cells,
    "load-lowercased": uploads.load_lowercased,
    "combine-countries": uploads.combine_countries,
    "publish-country-series": uploads.publish_country_series,
    "publish-scatter-plots": uploads.publish_scatter_plots,
    "export-upload-selections": uploads.export_upload_selections,
    "run-review-app": feedback.run_review_app,
    "import-csv": feedback.import_csv,
    "fit-sentiment": feedback.fit_sentiment,
    "label-feedback": feedback.label_feedback,
    "classify-feedback": feedback.classify_feedback,
    "evaluate-sentiment": feedback.evaluate_sentiment,
    "register-names": launches.register_names,
    "resolve-connections": launches.resolve_connections,
    "rebase-landing-pages": launches.rebase_landing_pages,
    "rebase-page-scripts": launches.rebase_page_scripts,
    "rebase-served-files": launches.rebase_served_files,
    "follow-runs": relay.follow_runs,
    "rotate-relay-logs": relay.rotate_relay_logs,
    "collect-logs": logs.collect_logs,
    "tail-logs": logs.tail_logs,
    "index-output": logs.index_output,
    "archive-logs": logs.archive_logs,
    "archive-as-text": logs.archive_as_text,
    "parse-logs": logs.parse_logs,
    "complete-instructions": chat.complete_instructions,
    "replay-chats": chat.replay_chats,
    "export-requests": chat.export_requests,
    "write-prompts": search.write_prompts,
    "answer-questions": search.answer_questions,
    "embed-passages": search.embed_passages,
    "organize-vectors": search.organize_vectors,
    "search-organized": search.search_organized,
    "export-documents": corpus.export_documents,
    "build-index": corpus_index.build_index,
    "refresh-index": corpus_index.refresh_index,
    "compact-index": corpus_index.compact_index,
    "answer-from-index": corpus.answer_from_index,
    "answer-from-files": corpus.answer_from_files,
}

# Maps each streaming command to its job class and source table.
STREAM_JOBS = {
    "stream-run-status": (RunStatus, "relay_lines"),
    "stream-log-archive": (LogArchive, "log_files"),
    "stream-live-logs": (LiveLogRecords, "log_lines"),
    "stream-chat-state": (ChatState, "chat_turns"),
    "stream-feedback": (FeedbackAppend, "feedback_posts"),
    "stream-sentiment": (FeedbackSentiment, "feedback_posts"),
    "stream-pickups": (HourlyPickups, "pickups"),
    "stream-selections": (SelectionState, "selections"),
    "stream-uploads": (UploadIngestion, "csv_files"),
    "stream-term-statistics": (TermStatistics, "passages"),
    "stream-prompts": (QuestionPrompts, "questions"),
}

# Maps each parameter type to its argparse converter and metavar.
_ARG_CONVERTERS = {
    DataFrame: (str, "PARQUET"),
    timedelta: (lambda minutes: timedelta(minutes=float(minutes)), "MINUTES"),
    time: (time.fromisoformat, "HH:MM"),
    Box: (lambda corners: Box(*map(float, corners.split(","))), "X0,Y0,X1,Y1"),
    Callable: (pkgutil.resolve_name, "MODULE:LOADER"),
    Mapping: (json.loads, "JSON"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified by ``argv``, creating a session if ``spark`` is not provided."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    spark = spark or build_session(f"vitrine {options['job']}")
    if options["job"] in BATCH_JOBS:
        job = BATCH_JOBS[options["job"]]
        job(**_resolve_arguments(spark, _parameters(job), options))
        return
    job_class, table = STREAM_JOBS[options["job"]]
    stream_df = read_table_stream(
        spark, options["feed"], table, options["files_per_batch"]
    )
    job = job_class(**_resolve_arguments(spark, _parameters(job_class), options))
    await_queries(
        job.start(
            stream_df,
            **_resolve_arguments(spark, _get_start_parameters(job_class), options),
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vitrine", description="The data work behind dashboards and chat apps."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(
        name: str, job: Callable, parameters: Sequence[inspect.Parameter]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in parameters:
            if parameter.annotation is not SparkSession:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_kwargs(parameter),
                )
        return command

    for name, job in BATCH_JOBS.items():
        add_command(name, job, _parameters(job))
    for name, (job_class, table) in STREAM_JOBS.items():
        command = add_command(
            name,
            job_class,
            [*_parameters(job_class), *_get_start_parameters(job_class)],
        )
        command.add_argument(
            "--feed",
            required=True,
            help=f"the folder into which Parquet files of {table} arrive",
        )
        command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser


def _parameters(job: Callable) -> list[inspect.Parameter]:
    hints = get_type_hints(job)
    return [
        param.replace(annotation=hints.get(name))
        for name, param in inspect.signature(job).parameters.items()
    ]


def _get_start_parameters(job_class: type) -> list[inspect.Parameter]:
    _self, _stream, *remaining = _parameters(job_class.start)
    return remaining


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    converter, metavar = _ARG_CONVERTERS.get(
        get_origin(param_type) or param_type, (param_type, None)
    )
    if parameter.default is parameter.empty:
        return {"type": converter, "metavar": metavar, "required": True}
    help_text = (
        None
        if callable(parameter.default) or parameter.default is None
        else "default: %(default)s"
    )
    return {
        "type": converter,
        "metavar": metavar,
        "default": parameter.default,
        "help": help_text,
    }


def _resolve_arguments(
    spark: SparkSession,
    parameters: Sequence[inspect.Parameter],
    options: Mapping[str, object],
) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        value = options[parameter.name]
        return spark.read.parquet(value) if parameter.annotation is DataFrame else value

    return {parameter.name: resolve_value(parameter) for parameter in parameters}
