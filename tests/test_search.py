import random
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_tuples,
)
from vitrine.plans import search

DIMENSIONS = 4
EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 4,
    [NAN, 1.0, 1.0, 1.0],
    [INF, 1.0, 1.0, 1.0],
    [None, 1.0, 1.0, 1.0],
]


def random_rows(id_column, corpus_ids, seed):
    """Generate rows from a small set of words and vectors, so that duplicates and tied scores are common."""
    rng = random.Random(seed)
    words = ["the"] * 30 + ["The", "of", "é,"] * 8 + [f"w{n}" for n in range(120)]

    def make_embedding():
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_VECTORS)
        return [float(rng.randint(-2, 2)) for _ in range(DIMENSIONS)]

    return [
        {
            id_column: row_id,
            "corpus_id": corpus_id,
            "text": rng.choice([" ", "\xa0", "\n\n"]).join(
                rng.choices(words, k=rng.randint(0, 5))
            ),
            "embedding": make_embedding(),
        }
        for row_id, corpus_id in zip(
            rng.sample(range(-(2**40), 2**40), len(corpus_ids)), corpus_ids
        )
    ]


PASSAGES = random_rows("passage_id", [1] * 300 + [2] * 30 + [3] * 2 + [4] * 50, seed=1)
PASSAGES.append({"passage_id": 0, "corpus_id": 6, "text": " ", "embedding": None})
QUESTIONS = random_rows(
    "question_id", [1] * 150 + [2] * 10 + [3] * 5 + [5] * 50 + [6], seed=2
)
QUESTIONS.append(
    {"question_id": 0, "corpus_id": 2, "text": None, "embedding": [1.0] * 4}
)
QUESTIONS.append(
    {"question_id": 1, "corpus_id": 2, "text": "the {context}", "embedding": None}
)


def get_passage_values(question, column):
    return {
        row["passage_id"]: row[column]
        for row in PASSAGES
        if row["corpus_id"] == question["corpus_id"]
    }


def build_expected_hits(search_fn):
    return [
        (q["question_id"], rank, *hit)
        for q in QUESTIONS
        for rank, hit in enumerate(search_fn(q), 1)
    ]


def find_nearest_passages(question):
    return brute_force.nearest_neighbours(
        question["embedding"], get_passage_values(question, "embedding"), DIMENSIONS
    )


def expected_prompt(question, template):
    texts = get_passage_values(question, "text")
    vectors = get_passage_values(question, "embedding")
    context_ids = brute_force.context_ids(
        question["text"], question["embedding"], texts, vectors, DIMENSIONS
    )
    prompt = template.format(
        context="\n\n".join(map(texts.get, context_ids)), question=question["text"]
    )
    return (
        question["question_id"],
        len(context_ids),
        None if question["text"] is None else prompt,
    )


@pytest.fixture
def passages(spark):
    return make_df(spark, "passages", PASSAGES)


@pytest.fixture
def questions(spark):
    return make_df(spark, "questions", QUESTIONS)


def test_prompts_match_brute_force_retrieval(passages, questions, folder):
    template = "{question}? {{{context}}}"
    prompts_df = search.write_prompts(passages, questions, folder, template, DIMENSIONS)
    assert_same_rows(
        collect_tuples(prompts_df),
        [expected_prompt(question, template) for question in QUESTIONS],
    )


def test_rerun_after_failure_reuses_committed_replies_and_sends_only_pending_requests(
    spark, passages, folder
):
    def make_model_loader(reply_text, fail_after_commit):
        def generate_replies(requests, temperature):
            if fail_after_commit and any(Path(folder).glob("reply_store/*/_SUCCESS")):
                raise ConnectionError("made-up outage")
            return [reply_text] * len(requests)

        return lambda: generate_replies

    questions_df = make_df(
        spark,
        "questions",
        [{"question_id": n, "corpus_id": 1, "text": f"the {n}"} for n in range(80)],
    )
    with pytest.raises(Exception, match="made-up outage"):
        search.answer_questions(
            passages,
            questions_df,
            folder,
            make_model_loader("first", True),
            DIMENSIONS,
            model_name="one model",
        )
    n_committed = spark.read.parquet(f"{folder}/reply_store").count()
    answers_df = search.answer_questions(
        passages,
        questions_df,
        folder,
        make_model_loader("second", False),
        DIMENSIONS,
        model_name="one model",
    )
    assert collect_tuples(answers_df.groupBy("answer").count()) == [
        ("first", n_committed),
        ("second", 80 - n_committed),
    ]


def test_every_question_in_shared_dataset_is_answered_from_its_prompt(
    spark, small_data_dir
):
    answers_df = search.rag_answers(spark, small_data_dir)
    prompts_df = search.rag_prompts(spark, small_data_dir)
    rows = collect_dicts(answers_df.join(prompts_df, "question_id", "full"))
    system_message = {"role": "system", "content": "You are a helpful assistant."}
    for row in rows:
        expected_messages = [system_message, {"role": "user", "content": row["prompt"]}]
        expected = (
            (None, True, "no_text")
            if row["prompt"] is None
            else (expected_messages, False, None)
        )
        assert (row["messages"], row["answer"] is None, row["error"]) == expected
