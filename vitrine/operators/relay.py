"""Track run status from relay client logs.

Log lines have ``run_id``, ``seq`` and ``line``, and may be delivered more than once. A single always-on
run can heavily skew the data, so no step sorts or collects a run's lines. Instead, each run's status
is aggregated to minimum ``seq`` values and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import relay_lines
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.text import strip
from vitrine.functions.times import utc_date
from vitrine.operators.launches import with_public_name
from vitrine.operators.ordering import exact_median
from vitrine.operators.skew import find_hot_keys, join_lookup, materialize_for_broadcast

REFUSED_OUTCOMES = ("rejected", "unsupported")
MICROS_PER_SECOND = 1e6
# Start delays, in microseconds, are ranked in blocks of about a quarter of a second.
DELAY_BLOCK_BITS = 18


def sanitize_lines(lines: DataFrame, launches: DataFrame) -> DataFrame:
    """Deduplicate lines and clean them for display. Runs without a launch default to the native client."""
    return _clean_lines(lines.distinct(), _ssh_runs(launches), _hot_runs(lines)).select(
        lines.columns
    )


def classify_lines(lines: DataFrame, launches: DataFrame) -> DataFrame:
    """Return the ``is_started`` flag and ``failure`` type of each sanitized line. A line can have both."""
    line = F.col("line")
    flags = (
        relay_lines.is_started(line).alias("is_started"),
        relay_lines.classify_failure(line).alias("failure"),
    )
    # Deduplicate last, once the text column is dropped and the rows are narrow.
    return (
        _clean_lines(lines, _ssh_runs(launches), _hot_runs(lines))
        .select("run_id", "seq", *flags)
        .distinct()
    )


def first_signals(line: Column) -> Column:
    """Aggregate a run's cleaned lines to the first occurrence of each signal type.

    Duplicates and arrival order do not affect a minimum, so this also works as streaming state.
    """
    failure = relay_lines.classify_failure(line)
    seq = F.col("seq")
    started_seq = F.when(relay_lines.is_started(line), seq)
    return F.struct(
        F.min(started_seq).alias("started"),
        F.min_by("logged_at", started_seq).alias("came_up_at"),
        *(
            F.min(F.when(failure == kind, seq)).alias(kind)
            for kind in relay_lines.FAILURES
        ),
    )


def signal_columns(signals: Column) -> list[Column]:
    """Derive run status columns from ``first_signals``. Failure is terminal, so a later start is ignored."""
    fatal_seq = F.least(*(signals[kind] for kind in relay_lines.FAILURES))
    is_valid_start = fatal_seq.isNull() | (signals["started"] <= fatal_seq)
    return [
        F.when(is_valid_start, signals["started"]).alias("started_seq"),
        F.when(is_valid_start, signals["came_up_at"]).alias("came_up_at"),
        fatal_seq.alias("fatal_seq"),
        F.coalesce(
            *(F.when(signals[kind] == fatal_seq, kind) for kind in relay_lines.FAILURES)
        ).alias("failure"),
    ]


def aggregate_run_signals(lines: DataFrame, launches: DataFrame) -> DataFrame:
    """Compute ``signal_columns`` for runs with signals. Lines without a status phrase are filtered at the scan."""
    status_lines = lines.filter(relay_lines.may_contain_status(F.col("line")))
    return (
        _clean_lines(status_lines, _ssh_runs(launches), _hot_runs(lines))
        .groupBy("run_id")
        .agg(first_signals(F.col("line")).alias("signals"))
        .select("run_id", *signal_columns(F.col("signals")))
    )


def lines_until_fatal(lines: DataFrame, launches: DataFrame) -> DataFrame:
    """Return each run's sanitized lines up to and including the first fatal line, flagged by ``is_fatal``."""
    fatal_seqs = (
        aggregate_run_signals(lines, launches).select("run_id", "fatal_seq").dropna()
    )
    return get_lines_for_runs(
        lines,
        materialize_for_broadcast(
            _ssh_runs(launches).join(fatal_seqs, "run_id", "full")
        ),
        how="left",
    )


def get_lines_for_runs(
    lines: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute ``lines_until_fatal`` for ``runs`` whose ``mode``, ``url`` and ``fatal_seq`` are already known.

    With ``how="left"``, lines from unmatched runs are also kept and treated as native client output.
    """
    return (
        _clean_lines(
            lines.distinct(),
            runs.select("run_id", "mode", "url", "fatal_seq"),
            _hot_runs(lines),
            how,
        )
        .filter(F.col("fatal_seq").isNull() | (F.col("seq") <= F.col("fatal_seq")))
        .select(
            *lines.columns,
            F.col("seq").eqNullSafe(F.col("fatal_seq")).alias("is_fatal"),
        )
    )


def with_refusal(launches: DataFrame) -> DataFrame:
    """Apply ``with_public_name`` and add ``refusal`` and ``reason`` for launches that never reach the relay."""
    is_unsupported = F.col("is_secret") & (F.col("mode") == "ssh")
    return with_public_name(launches).withColumns(
        {
            "refusal": F.when(F.col("error").isNotNull(), "rejected").when(
                is_unsupported, "unsupported"
            ),
            "reason": F.coalesce("error", F.when(is_unsupported, "secret_over_ssh")),
        }
    )


def with_outcome(launches: DataFrame, signals: DataFrame) -> DataFrame:
    """Apply ``with_refusal``, join ``signals`` to the accepted launches, and add each launch's ``outcome``."""
    start_status = F.when(F.col("started_seq").isNotNull(), "started").otherwise(
        "pending"
    )
    join_condition = (F.col("run_id") == F.col("_run_id")) & F.col("refusal").isNull()
    return (
        with_refusal(launches)
        .join(signals.withColumnRenamed("run_id", "_run_id"), join_condition, "left")
        .drop("_run_id")
        .withColumn("outcome", F.coalesce("refusal", "failure", start_status))
    )


def daily_outcomes(launches: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute launch outcome counts and the exact median startup time per UTC day and mode."""
    keys, outcome = ["day", "mode"], F.col("outcome")
    runs = materialize_for_broadcast(
        with_outcome(launches, aggregate_run_signals(lines, launches)).select(
            utc_date(F.col("started_at")).alias("day"),
            "mode",
            "outcome",
            (F.unix_micros("came_up_at") - F.unix_micros("started_at")).alias("delay"),
        )
    )
    counts = runs.groupBy(*keys).agg(
        F.count("*").alias("n_launches"),
        F.count_if(outcome.isin(*REFUSED_OUTCOMES)).alias("n_refused"),
        F.count_if(outcome == relay_lines.NAME_CONFLICT).alias("n_conflicts"),
        F.count_if(outcome == relay_lines.VISITOR_ERROR).alias("n_visitor_errors"),
        F.count_if(outcome == "started").alias("n_started"),
        F.count_if(outcome == "pending").alias("n_pending"),
    )
    return (
        counts.join(exact_median(runs, keys, "delay", DELAY_BLOCK_BITS), keys, "left")
        .withColumn("median_start_seconds", F.col("median") / MICROS_PER_SECOND)
        .drop("median")
    )


def _ssh_runs(launches: DataFrame) -> DataFrame:
    return with_public_name(launches.filter(F.col("mode") == "ssh")).select(
        "run_id", "mode", "url"
    )


def _hot_runs(lines: DataFrame) -> DataFrame:
    return find_hot_keys(lines, ["run_id"])


def _clean_lines(
    lines: DataFrame, runs: DataFrame, hot_keys: DataFrame, how: str = "left"
) -> DataFrame:
    """Join lines to their runs, filter out SSH noise and clean the text for display."""
    line = F.col("line")
    is_ssh = F.col("mode").eqNullSafe("ssh")
    cleaned_line = F.when(is_ssh, relay_lines.clean_ssh(line, F.col("url"))).otherwise(
        relay_lines.clean_native(line)
    )
    return (
        join_lookup(lines, runs, ["run_id"], salt_by=["seq"], how=how, hot=hot_keys)
        .withColumn("line", evaluate_once(strip(line)))
        .filter(~(is_ssh & relay_lines.is_ssh_noise(line)))
        .withColumn("line", cleaned_line)
    )
