"""Maintain each conversation's current history from the stream of chat turns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.functions.prompts import SYSTEM_MESSAGE, prepend_system_message, message
from vitrine.operators import chat
from vitrine.session import ship_package
from vitrine.streaming.sinks import StreamJob, use_rocksdb_state_store
from vitrine.streaming.tables import KeyedTable, arrival_order

_COMMON_FIELDS = "conv_id bigint, since bigint, session_no bigint, last_turn bigint"
CONVERSATION_SCHEMA = (
    f"{_COMMON_FIELDS}, dialogue array<struct<role: string, content: string>>"
)

_CHANGE_SCHEMA = f"{_COMMON_FIELDS}, roles array<string>, contents array<string>"
_STATE_SCHEMA = (
    "since bigint, first_turn bigint, last_turn bigint, resets array<bigint>, "
    "turns array<bigint>, roles array<string>, contents array<string>"
)


class ChatState(StreamJob):
    """Keeps each conversation's latest session as keyed state, and upserts it into the ``conversations`` table.

    A micro-batch loads state only for the conversations it contains, and emits only those that changed.
    """

    def start(self, turns: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of turns, which may be duplicated or out of order. State never expires."""
        ship_package(self.spark)
        dialogue_message = F.when(chat.is_dialogue(), chat.turn_message())
        is_reset = F.coalesce("is_reset", F.lit(False)).alias("is_reset")
        changes = (
            turns.withColumns(
                {"since": arrival_order(F.col("sent_at")), "said": dialogue_message}
            )
            .select("conv_id", "turn", "since", is_reset, "said.*")
            .groupBy("conv_id")
            .applyInPandasWithState(
                _update_conversation_state,
                _CHANGE_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
            .withColumn("dialogue", F.zip_with("roles", "contents", message))
            .drop("roles", "contents")
        )
        with use_rocksdb_state_store(turns.sparkSession):
            return [
                self._each_batch(changes, "conversations", self._conversations.upsert)
            ]

    def read(self, system: str = SYSTEM_MESSAGE) -> DataFrame:
        """Return the messages that would be sent to the model next for each conversation."""
        messages = prepend_system_message(F.col("dialogue"), system)
        return self._conversations.read().select(
            "conv_id",
            "session_no",
            "last_turn",
            F.size(messages).alias("n_messages"),
            messages.alias("messages"),
        )

    @property
    def _conversations(self) -> KeyedTable:
        return self._keyed(
            "conversations", CONVERSATION_SCHEMA, ["conv_id"], ["since", "conv_id"]
        )


class _History(NamedTuple):
    """Conversation state. The latest reset only advances, so earlier sessions retain just their reset turn numbers."""

    since: int
    first_turn: int
    last_turn: int
    resets: list[int]
    turns: list[int]
    roles: list[str]
    contents: list[str]

    def with_turns(self, new_turns: pd.DataFrame) -> _History:
        turns, reset_flags, roles, contents = (
            new_turns[name].tolist() for name in ("turn", "is_reset", "role", "content")
        )
        first_turn = min(self.first_turn, *turns)
        last_turn = max(self.last_turn, *turns)
        resets = sorted(
            {
                *self.resets,
                *(turn for turn, is_reset in zip(turns, reset_flags) if is_reset),
            }
        )
        unique_turns = {
            *zip(self.turns, self.roles, self.contents),
            *zip(turns, roles, contents),
        }
        session_start = max(resets, default=first_turn)
        session_turns = sorted(
            (turn, role, content)
            for turn, role, content in unique_turns
            if role and turn >= session_start
        )
        return _History(
            self.since,
            first_turn,
            last_turn,
            resets,
            *([entry[i] for entry in session_turns] for i in range(3)),
        )


def _update_conversation_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    history = previous_history = _History(*state.get) if state.exists else None
    for new_turns in arrivals:
        if history is None:
            turn = int(new_turns["turn"].iloc[0])
            history = _History(
                int(new_turns["since"].iloc[0]), turn, turn, [], [], [], []
            )
        if previous_history is None:
            history = history._replace(
                since=min(history.since, *new_turns["since"].tolist())
            )
        history = history.with_turns(new_turns)
    if history != previous_history:
        state.update(tuple(history))
        output_fields = {
            name: getattr(history, name)
            for name in ("since", "last_turn", "roles", "contents")
        }
        yield pd.DataFrame(
            [
                {
                    "conv_id": key[0],
                    "session_no": len({history.first_turn, *history.resets}),
                    **output_fields,
                }
            ]
        )
