"""Jobs and reports for chat apps: prompt construction and reply generation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.prompts import (
    INSTRUCTION_TEMPLATE,
    SYSTEM_MESSAGE,
    build_chat_request,
    render_template,
)
from vitrine.models import Generator
from vitrine.models.quoting import load_quoting_model
from vitrine.operators import chat
from vitrine.operators.inference import replay_sessions
from vitrine.operators.reply_store import N_COMMITS, ReplyStore
from vitrine.sources.json_lines import write_json_lines
from vitrine.sources.tables import read_table, write_table
from vitrine.storage import new_folder, scratch_scope

INSTRUCTION_MAX_TOKENS = 512
CHAT_MAX_TOKENS = 128


def complete_instructions(
    turns: DataFrame,
    output_folder: str,
    load_model: Callable[[], Generator] = load_quoting_model,
    system: str = SYSTEM_MESSAGE,
    options: Mapping[str, object] | None = None,
    model_name: str | None = None,
    n_commits: int = N_COMMITS,
) -> DataFrame:
    """Generate a completion for each user message, without history. Overwrites and returns the ``replies`` table.

    ``options`` are passed to the model; ``max_tokens`` defaults to 512. Replies are cached in a ``ReplyStore`` under
    ``reply_store``, so identical prompts need only one model call, within and across runs.
    """
    model_options = {"max_tokens": INSTRUCTION_MAX_TOKENS, **(options or {})}
    store = ReplyStore(
        f"{output_folder}/reply_store", load_model, model_options, model_name
    )
    with scratch_scope(turns.sparkSession):
        prompts = _build_instruction_prompts(turns, F.lit(system))
        replies = store.with_reply(
            prompts, "reply", "prompt", ["conv_id", "turn"], n_commits
        )
        return write_table(replies, output_folder, "replies")


def replay_chats(
    turns: DataFrame,
    output_folder: str,
    load_model: Callable[[], Generator] = load_quoting_model,
    system: str = SYSTEM_MESSAGE,
    max_tokens: int = CHAT_MAX_TOKENS,
) -> DataFrame:
    """Replay user sessions against a chat model. Overwrites and returns the ``replies`` table."""
    replies = replay_sessions(turns, load_model, system, {"max_tokens": max_tokens})
    return write_table(replies, output_folder, "replies")


def export_requests(
    questions: DataFrame, output_folder: str, system: str = SYSTEM_MESSAGE
) -> DataFrame:
    """Export questions with non-null text as JSON Lines chat requests. Overwrites and returns ``requests``."""
    text = F.col("text")
    requests = questions.filter(text.isNotNull()).select(
        "question_id", build_chat_request(text, system).alias("messages")
    )
    return write_json_lines(requests, output_folder, "requests")


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message history that a chat model would receive for each user turn."""
    return chat.histories(_read_turns(spark, data_dir))


def chat_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length of each session's history before it is reset."""
    return chat.summarize_sessions(_read_turns(spark, data_dir))


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each user message as a prompt for an instruction model."""
    return _build_instruction_prompts(
        _read_turns(spark, data_dir), F.lit(SYSTEM_MESSAGE)
    )


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``complete_instructions`` with a new output folder."""
    return complete_instructions(
        _read_turns(spark, data_dir), new_folder(spark, "completions")
    )


def chat_session_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``replay_chats`` with a new output folder."""
    return replay_chats(_read_turns(spark, data_dir), new_folder(spark, "chat-replies"))


def build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_requests`` with a new output folder and return one row per message."""
    requests = export_requests(
        read_table(spark, data_dir, "questions"), new_folder(spark, "requests")
    )
    messages = requests.select(
        "question_id", F.posexplode("messages").alias("at", "message")
    )
    return messages.select(
        "question_id", (F.col("at") + 1).alias("message_no"), "message.*"
    )


def _build_instruction_prompts(turns: DataFrame, system: Column) -> DataFrame:
    prompt = render_template(
        INSTRUCTION_TEMPLATE, system=system, instruction=F.col("text")
    )
    return chat.deduplicate_turns(turns.filter(F.col("role") == "user")).select(
        "conv_id", "turn", prompt.alias("prompt")
    )


def _read_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_turns")
