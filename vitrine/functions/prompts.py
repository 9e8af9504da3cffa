"""Prompt templates and chat messages."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default system message and the prompt formats that instruction-tuned models expect.
SYSTEM_MESSAGE = "You are a helpful assistant."
INSTRUCTION_TEMPLATE = (
    "\n<s>[INST]<<SYS>>\n{system}\n<</SYS>>\n\n\n{instruction}\n[/INST]\n"
)
CONTEXT_TEMPLATE = (
    "\n[INST] Here's some context which might or might not help you answer: {context}\n\n"
    "Based on this context, answer this question: {question}\n[/INST]\n"
)


def render_template(template: str, **columns: Column) -> Column:
    """Fill each ``{name}`` placeholder from a column; return null if any referenced column is null.

    The template is parsed before values are substituted, so braces in the data stay literal.
    """
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in columns or format_spec or conversion:
            raise ValueError(
                f"the template may only use the plain slots {sorted(columns)}, not {name!r}"
            )
        parts.append(columns[name])
    return F.concat(*parts)


def message(role: Column | str, content: Column) -> Column:
    """Build a chat message as ``struct(role, content)``."""
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def prepend_system_message(
    messages: Column, system_message: str = SYSTEM_MESSAGE
) -> Column:
    """Prepend the system message to ``messages``."""
    return F.concat(F.array(message("system", F.lit(system_message))), messages)


def build_chat_request(prompt: Column, system_message: str = SYSTEM_MESSAGE) -> Column:
    """Build an array of the system message and the user's ``prompt``; return null if ``prompt`` is null."""
    return F.when(
        prompt.isNotNull(),
        prepend_system_message(F.array(message("user", prompt)), system_message),
    )
