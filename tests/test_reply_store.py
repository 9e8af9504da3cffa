"""Tests for the reply store, using synthetic messages and a fake model."""

import re
import uuid

import pytest

from tests.support import make_df, collect_tuples
from vitrine.plans import chat, search


@pytest.fixture
def telltale(tmp_path):
    """Return an echo model loader and a function that counts the model requests made since its last call."""
    seen_markers = set()

    def echo_requests(requests, **options):
        for _ in requests:
            (tmp_path / f"call-{uuid.uuid4()}").touch()
        return [f"{request} {options}" for request in requests]

    def count_new_calls():
        new_markers = set(tmp_path.glob("call-*")) - seen_markers
        seen_markers.update(new_markers)
        return len(new_markers)

    return (lambda: echo_requests), count_new_calls


def test_identical_requests_are_deduplicated_within_and_across_runs(
    spark, folder, telltale
):
    load_model, count_new_calls = telltale

    def run_and_count_calls(texts, **settings):
        turns_df = make_df(
            spark,
            "chat_turns",
            [
                {"conv_id": n, "turn": 0, "role": "user", "text": t}
                for n, t in enumerate(texts)
            ],
        )
        replies = collect_tuples(
            chat.complete_instructions(
                turns_df, folder, load_model, n_commits=2, **settings
            )
        )
        options = {"max_tokens": 512, **settings.get("options", {})}
        for text, (_, _, prompt, reply, error) in zip(texts, replies, strict=True):
            assert (reply, error) == (
                (None, "no_text") if text is None else (f"{prompt} {options}", None)
            )
        return count_new_calls()

    assert run_and_count_calls(["hi"] * 500 + ["", None, "bye"]) == 3
    assert run_and_count_calls(["bye", "hi", "new"]) == 1
    assert (
        run_and_count_calls(["hi"], options={"top_p": 0.5})
        == run_and_count_calls(["hi"], model_name="another")
        == 1
    )


def test_changed_question_or_setting_does_not_return_stale_answer(
    spark, folder, telltale
):
    load_model, count_new_calls = telltale
    passages_df = make_df(
        spark, "passages", [{"passage_id": 1, "corpus_id": 1, "text": "sky"}]
    )

    def answer_and_count_calls(texts_by_id, **settings):
        questions_df = make_df(
            spark,
            "questions",
            [
                {"question_id": n, "corpus_id": 1, "text": t}
                for n, t in texts_by_id.items()
            ],
        )
        answers_df = search.answer_questions(
            passages_df,
            questions_df,
            folder,
            load_model,
            2,
            "{question}",
            1,
            **settings,
        )
        return (
            dict(collect_tuples(answers_df, "question_id", "answer")),
            count_new_calls(),
        )

    first_run, _ = answer_and_count_calls({1: "sky", 2: "sea", 3: "land"})
    second_run, n_calls = answer_and_count_calls({1: "sky", 2: "ocean"})
    assert n_calls == 1 and second_run == first_run | {
        2: first_run[2].replace("sea", "ocean")
    }
    assert spark.read.parquet(f"{folder}/answers").count() == 4
    third_run, n_calls = answer_and_count_calls(
        {1: "sky"}, system="Be brief.", temperature=0.7
    )
    assert (
        n_calls == 1
        and "Be brief." in third_run[1]
        and "'temperature': 0.7" in third_run[1]
    )
