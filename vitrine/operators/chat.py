"""Sessionize chat turns at resets and build the message history sent to a model.

Turns have ``conv_id``, ``turn``, ``role``, ``text`` and ``is_reset``, and may be delivered more than once.
Conversation length is unbounded, so a session is collected into an array only when an output row needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.prompts import SYSTEM_MESSAGE, prepend_system_message, message
from vitrine.operators.ordering import choose_sparse_levels, with_running_total
from vitrine.operators.skew import get_shuffle_partitions

DIALOGUE_ROLES = ("user", "assistant")
TURNS_PER_BLOCK = 64


def deduplicate_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate ``turns`` on ``conv_id`` and ``turn``, and fill null ``is_reset`` with false."""
    return turns.dropDuplicates(["conv_id", "turn"]).fillna(False, ["is_reset"])


def with_session_no(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add a 1-based ``session_no``. The first turn and every reset start a session."""
    reset_flag = F.col("is_reset").cast("int")
    levels = choose_sparse_levels(turns, "turn")
    return with_running_total(
        deduplicate_turns(turns),
        "session_no",
        reset_flag,
        ["conv_id"],
        ["turn"],
        1 - reset_flag,
        upper_levels=levels,
    )


def is_dialogue() -> Column:
    """Return whether a turn belongs in the history sent to the model."""
    return F.col("role").isin(*DIALOGUE_ROLES)


def turn_message() -> Column:
    """Convert a turn to a chat message, replacing null text with an empty string."""
    return message(F.col("role"), F.coalesce("text", F.lit("")))


def histories(turns: DataFrame, system: str = SYSTEM_MESSAGE) -> DataFrame:
    """For each user turn, return the system message and the session's dialogue up to and including that turn."""

    def user_turn_or_null(entry: Column, index: Column) -> Column:
        is_user = entry["message"]["role"] == "user"
        return F.when(
            is_user,
            F.struct(entry["turn"].alias("turn"), (index + 2).alias("n_messages")),
        )

    sessions = (
        with_session_no(turns)
        .filter(is_dialogue())
        .groupBy("conv_id", "session_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("turn", turn_message().alias("message")))
            ).alias("said")
        )
    )
    user_turns = F.array_compact(F.transform("said", user_turn_or_null))
    turn_histories = build_turn_histories(
        sessions, prepend_system_message(F.col("said.message"), system), user_turns
    )
    return turn_histories.select(
        "conv_id", "turn", "session_no", "n_messages", "messages"
    )


def build_turn_histories(
    sessions: DataFrame, dialogue: Column, user_turns: Column
) -> DataFrame:
    """Return one row per entry in ``user_turns``, with the first ``n_messages`` of the dialogue as ``messages``.

    Output size is quadratic in session length. To spread a long session across tasks, its turns are repartitioned
    in blocks, each with one copy of the dialogue prefix it needs.
    """
    session_keys = ("conv_id", "session_no")
    turns = F.col("turns")
    return (
        sessions.select(
            *session_keys,
            F.inline(
                F.array(F.struct(dialogue.alias("dialogue"), user_turns.alias("turns")))
            ),
        )
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.size(turns), F.lit(TURNS_PER_BLOCK))),
        )
        .withColumn("turns", F.slice(turns, F.col("block") + 1, TURNS_PER_BLOCK))
        .withColumn("dialogue", F.slice("dialogue", 1, F.array_max("turns.n_messages")))
        .repartition(
            get_shuffle_partitions(sessions.sparkSession), *session_keys, "block"
        )
        .select(*session_keys, "dialogue", F.inline(turns))
        .withColumn("messages", F.slice("dialogue", 1, F.col("n_messages")))
    )


def summarize_sessions(turns: DataFrame) -> DataFrame:
    """Compute turn counts, character count and time range per session. Text is dropped before the shuffle."""
    turn_lengths = turns.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0))
    ).drop("text")
    return (
        with_session_no(turn_lengths)
        .groupBy("conv_id", "session_no")
        .agg(
            F.min("turn").alias("first_turn"),
            F.count("*").alias("n_turns"),
            F.count_if(F.col("role") == "user").alias("n_user_turns"),
            F.sum("n_chars").alias("n_chars"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
        )
    )
