"""Tests for chat sessions and model inference, using synthetic turns and stub models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_df, collect_dicts, collect_tuples, parse_utc
from vitrine.operators import chat
from vitrine.plans import chat as jobs
from vitrine.plans import search
from vitrine.sources.tables import read_table

TURNS = [
    (1, 0, "user", "a", True),
    (1, 1, "assistant", None, None),
    (1, 4095, "system", "ignored", False),
    (1, 4096, "user", "{b}", None),
    (1, 9000, "system", "resets", True),
    (1, 9001, "user", None, False),
    (1, 2**40, "user", "😀", False),
    (2, -5, "user", "a", None),
    (2, 7, "user", "", False),
]
TURN_ROWS = [
    {
        "conv_id": conv_id,
        "turn": turn,
        "role": role,
        "text": text,
        "is_reset": is_reset,
        "sent_at": parse_utc(f"2024-03-{20 - n}"),
    }
    for n, (conv_id, turn, role, text, is_reset) in enumerate(TURNS)
]


@pytest.fixture
def turns(spark):
    return make_df(spark, "chat_turns", TURN_ROWS[::-1] + TURN_ROWS)


def contents(df, *columns):
    return collect_tuples(
        df.select("conv_id", "turn", "session_no", "messages.content", *columns)
    )


def test_history_starts_at_last_reset(turns):
    assert contents(chat.histories(turns, system="S")) == [
        (1, 0, 1, ["S", "a"]),
        (1, 4096, 1, ["S", "a", "", "{b}"]),
        (1, 9001, 2, ["S", ""]),
        (1, 2**40, 2, ["S", "", "😀"]),
        (2, -5, 1, ["S", "a"]),
        (2, 7, 1, ["S", "a", ""]),
    ]


@pytest.mark.parametrize(("rows_of", "per_turn"), [(chat.histories, 1)])
def test_long_session_is_distributed_across_partitions(spark, rows_of, per_turn):
    session_df = make_df(
        spark,
        "chat_turns",
        [{"conv_id": 1, "turn": n, "role": "user", "text": "a"} for n in range(640)],
    )
    rows = collect_tuples(
        rows_of(session_df), "turn", F.size("messages"), F.spark_partition_id()
    )
    assert [row[:2] for row in rows] == [(n, 2 + per_turn * n) for n in range(640)]
    assert len({partition_id for _, _, partition_id in rows}) > 3


def test_session_summary_includes_all_roles(turns):
    assert collect_tuples(chat.summarize_sessions(turns))[:2] == [
        (1, 1, 0, 4, 2, 11, parse_utc("2024-03-17"), parse_utc("2024-03-20")),
        (1, 2, 9000, 3, 2, 7, parse_utc("2024-03-14"), parse_utc("2024-03-16")),
    ]


def test_replay_appends_model_replies_to_history(turns, folder):
    def load_model():
        def generate_reply(messages, max_tokens):
            if messages[-1]["content"] == "😀":
                raise RuntimeError("made-up failure")
            return f"{max_tokens}<{'|'.join(m['role'][0] + m['content'] for m in messages)}>"

        return lambda requests, max_tokens: [
            generate_reply(messages, max_tokens) for messages in requests
        ]

    first_reply = "9<sS|ua>"
    assert contents(jobs.replay_chats(turns, folder, load_model, "S", 9), "reply") == [
        (1, 0, 1, ["S", "a"], first_reply),
        (1, 4096, 1, ["S", "a", first_reply, "{b}"], f"9<sS|ua|a{first_reply}|u{{b}}>"),
        (1, 2**40, 2, ["S", "😀"], None),
        (2, -5, 1, ["S", "a"], first_reply),
        (2, 7, 1, ["S", "a", first_reply, ""], f"9<sS|ua|a{first_reply}|u>"),
    ]


def test_replays_shared_sessions_turn_by_turn(spark, data_dir):
    rows = collect_tuples(jobs.chat_session_replies(spark, data_dir))
    user_turns = (
        read_table(spark, data_dir, "chat_turns")
        .filter("role = 'user' AND text IS NOT NULL")
        .distinct()
    )
    sessionized_turns = user_turns.join(
        jobs.chat_history(spark, data_dir), ["conv_id", "turn"]
    )
    expected = collect_tuples(
        sessionized_turns, "conv_id", "turn", "session_no", "text"
    )
    assert [(*row[:3], row[4][-1]["content"]) for row in rows] == expected
    history_by_session = {}
    for conv_id, _, session_no, n_messages, messages, reply in rows:
        initial_history = [
            {"role": "system", "content": "You are a helpful assistant."}
        ]
        assert messages[:-1] == history_by_session.get(
            (conv_id, session_no), initial_history
        )
        assert n_messages == len(messages) and len(reply.split()) <= 128
        history_by_session[conv_id, session_no] = [
            *messages,
            {"role": "assistant", "content": reply},
        ]


def test_model_error_is_isolated_to_failing_prompt(turns, folder):
    def load_model():
        def generate(prompts, **options):
            if any("{b}" in prompt for prompt in prompts):
                raise RuntimeError("made-up failure")
            return [[str(sorted(options.items())), "second candidate"] for _ in prompts]

        return generate

    replies = collect_tuples(
        jobs.complete_instructions(turns, folder, load_model, "{S}", {"top_p": 1})
    )
    prompt = "\n<s>[INST]<<SYS>>\n{S}\n<</SYS>>\n\n\na\n[/INST]\n"
    assert replies[0] == (1, 0, prompt, "[('max_tokens', 512), ('top_p', 1)]", None)
    assert [row[4] for row in replies] == [
        None,
        "model_error",
        "no_text",
        None,
        None,
        None,
    ]
    assert [row[3] is None for row in replies] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_exported_requests_round_trip_through_json(spark, folder):
    texts = ['"quoted" \\ {x}', "line\r\nbreak\u2028\x00", " 😀 ", "", None]
    questions = make_df(
        spark,
        "questions",
        [{"question_id": n, "text": text} for n, text in enumerate(texts)],
    )
    exported = collect_tuples(
        jobs.export_requests(questions, folder, "S"), "question_id", "messages.content"
    )
    assert exported == [(n, ["S", text]) for n, text in enumerate(texts[:-1])]


def test_custom_embeddings_are_normalized_and_blank_texts_skipped(spark, folder):
    passages = make_df(
        spark,
        "passages",
        [{"passage_id": n, "text": text} for n, text in enumerate(["abc", "\xa0", ""])],
    )
    vectors = search.embed_passages(
        passages, folder, lambda: lambda texts: [[len(text), 4] for text in texts]
    )
    assert collect_tuples(vectors) == [
        (0, True, pytest.approx([0.6, 0.8])),
        (1, False, None),
        (2, False, None),
    ]


def test_passages_with_overlapping_terms_have_similar_embeddings(spark, data_dir):
    rows = collect_dicts(
        search.embed_text(spark, data_dir).join(
            read_table(spark, data_dir, "passages"), "passage_id"
        )
    )
    assert all(
        row["has_text"]
        == bool(brute_force.terms(row["text"]))
        == (row["vector"] is not None)
        for row in rows
    )
    rows = [row for row in rows if row["has_text"]]
    vectors = np.array([row["vector"] for row in rows])
    term_sets = [set(brute_force.terms(row["text"])) for row in rows]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    pairs = np.triu_indices(len(rows), 1)
    jaccard = np.array(
        [
            len(term_sets[a] & term_sets[b]) / len(term_sets[a] | term_sets[b])
            for a, b in zip(*pairs)
        ]
    )
    cosines = (vectors @ vectors.T)[pairs]
    assert cosines[jaccard >= 0.8].mean() - cosines[jaccard <= 0.2].mean() > 0.5
