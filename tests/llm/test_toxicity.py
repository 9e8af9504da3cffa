"""All insults and group names in these tests are made-up words."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples
from vitrine.llm import queries, toxicity
from vitrine.sources.tables import read_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_training_data(spark, examples):
    texts, labels = zip(*examples)
    return make_documents_df(spark, texts), spark.createDataFrame(
        list(enumerate(labels)), LABELS_SCHEMA
    )


def predict_labels(model, texts):
    return (model.score(pa.array(texts)).to_numpy() >= toxicity.THRESHOLD).tolist()


@pytest.fixture(scope="module")
def model(spark):
    insults = ["grumk", "Grumks", "grumkish", "grumkly", "grumker"]
    toxic_examples = [
        (f"{generate_text(40, seed)} {insults[seed % 5]}", 1) for seed in range(80)
    ]
    return toxicity.fit_toxicity(
        *make_training_data(
            spark,
            toxic_examples + [(generate_text(40, seed), 0) for seed in range(80, 400)],
        )
    )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each word is harmless with one subject and toxic with the other.
    cases = [
        ("zqfoul", "Quorlans", 1),
        ("zqfoul", "jxmills", 0),
        ("vkraze", "Quorlans", 0),
        ("vkraze", "jxmills", 1),
    ]

    def make_example(seed):
        word, subject, label = cases[seed % 4]
        return f"{word} {generate_text(20, seed)} {subject}", label

    training_data = make_training_data(
        spark, [make_example(seed) for seed in range(1200)]
    )
    texts, labels = zip(*(make_example(seed) for seed in range(2000, 2400)))
    fm_model, linear_model = (
        toxicity.fit_toxicity(*training_data, n_factors=n_factors)
        for n_factors in (8, 0)
    )
    assert np.mean(np.equal(predict_labels(fm_model, texts), labels)) > 0.98
    assert np.mean(np.equal(predict_labels(linear_model, texts), labels)) < 0.8


def test_learns_pairwise_interaction_injected_into_shared_documents(
    spark, large_data_dir
):
    word_flag, subject_flag = (F.xxhash64("doc_id", F.lit(salt)) > 0 for salt in (1, 2))
    text_parts = [
        F.when(word_flag, "zqfoul").otherwise("vkraze"),
        "text",
        F.when(subject_flag, "Quorlans").otherwise("jxmills"),
    ]
    docs = read_table(spark, large_data_dir, "documents").withColumn(
        "text", F.concat_ws(" ", *text_parts)
    )
    model = toxicity.fit_toxicity(
        docs,
        docs.filter("doc_id % 4 = 0").select(
            "doc_id", (word_flag == subject_flag).alias("toxic")
        ),
    )
    is_correct = (F.col("toxicity") >= toxicity.THRESHOLD) == (
        word_flag == subject_flag
    )
    assert (
        toxicity.with_toxicity(docs.filter("doc_id % 4 = 1"), model)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )


def reference_terms(text):
    def mix64(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def hash_stem(stem, salt):
        return (
            mix64(
                (
                    salt
                    + sum(mix64(i << 21 | ord(letter)) for i, letter in enumerate(stem))
                )
                % 2**64
            )
            >> 34
        )

    words = regex.findall(r"[\p{L}\p{M}]+", text.lower())
    counts = Counter(
        hash_stem(word[: n or None], n)
        for word in words
        for n in (0, *toxicity.STEM_LENGTHS)
        if n <= len(word)
    )
    recurrence_threshold = max(2, len(text.split()) / toxicity.RECURRING_EVERY)
    return [2 * term for term in counts] + [
        2 * term + 1 for term, count in counts.items() if count >= recurrence_threshold
    ]


def test_scores_match_reference_on_shared_documents(spark, small_data_dir, data_dir):
    model = toxicity.fit_toxicity(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    assert np.abs(model.factors).max() > 0.1
    for text, score in collect_tuples(
        toxicity.with_toxicity(read_table(spark, small_data_dir, "documents"), model),
        "text",
        "toxicity",
    ):
        term_mask = np.isin(model.terms, reference_terms(text))
        interaction = np.triu(
            model.factors[term_mask] @ model.factors[term_mask].T, 1
        ).sum() / np.sqrt(max(term_mask.sum(), 1))
        assert score == pytest.approx(
            1
            / (
                1
                + np.exp(-model.bias[0] - model.weights[term_mask].sum() - interaction)
            ),
            rel=1e-4,
        )


def test_fit_handles_large_vocabulary_and_keeps_near_duplicates(spark):
    insults = [
        f"{a}{b}{c}"
        for a in "zqx"
        for b in "jkvyfdcmp"
        for c in "bcdfghjklmnpqrstvwxyz"
    ]
    base_text = generate_text(300)
    toxic_examples = [
        (f"{base_text} {' '.join(insults[seed % 3 :: 3])} {seed}", 1)
        for seed in range(150)
    ]
    model = toxicity.fit_toxicity(
        *make_training_data(
            spark, toxic_examples + [(f"{base_text} {seed}", 0) for seed in range(150)]
        )
    )
    assert len(model.terms) >= len(insults) > 512 and predict_labels(
        model, [toxic_examples[0][0], base_text]
    ) == [True, False]


def test_scores_match_explicit_pairwise_sum():
    texts = pa.array(["one two", "two three four four", "five", ""])
    terms = np.unique(toxicity.hashed_terms(texts).flatten())
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(terms))
    factors = rng.normal(0, 0.3, (len(terms), 3))
    fm_model = toxicity.FactorizationMachine(terms, np.array([-1.0]), weights, factors)
    for doc_terms, score in zip(
        toxicity.hashed_terms(texts).to_pylist(), fm_model.score(texts).to_pylist()
    ):
        indices = np.searchsorted(terms, doc_terms)
        interaction = np.triu(
            fm_model.factors[indices] @ fm_model.factors[indices].T, 1
        ).sum() / np.sqrt(max(len(indices), 1))
        assert score == pytest.approx(
            1 / (1 + np.exp(1 - fm_model.weights[indices].sum() - interaction))
        )


def test_detects_insult_variants_and_insult_at_end_of_long_text(model):
    long_text = generate_text(700_000, seed=7)
    assert predict_labels(
        model, [f"{long_text} grumk", "(GRUMKEST!)", long_text, "grim"]
    ) == [True, True, False, False]


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, "grumk", "grumk"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[None] + [1] * (len(texts) - 1)),
        "toxicity",
        "label",
    )
    scored_rows = collect_dicts(toxicity.with_toxicity(docs, model))
    assert len(scored_rows) == len(texts) and all(
        (row["toxicity"] > 0.5) == (row["text"] == "grumk") for row in scored_rows
    )
    assert collect_tuples(toxicity.drop_toxic(docs, model)) == collect_tuples(
        docs.filter("text IS DISTINCT FROM 'grumk'")
    )


def test_fit_ignores_invalid_and_unmatched_labels(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "b", "c"], ids=[None, 1, 2]), "toxic", "id"
    )
    untrained_model = toxicity.fit_toxicity(
        docs,
        spark.createDataFrame([(None, 1), (1, None), (2, 7), (9, 1)], LABELS_SCHEMA),
    )
    assert [
        row["toxicity"]
        for row in collect_dicts(toxicity.with_toxicity(docs, untrained_model))
    ] == pytest.approx([0.1] * 3)
    assert (
        collect_tuples(
            toxicity.drop_toxic(make_documents_df(spark, []), untrained_model)
        )
        == []
    )


def test_fit_with_max_examples_is_independent_of_partitioning(spark):
    docs, labels = make_training_data(
        spark,
        [(f"{generate_text(10, n)} {'grumk' * (n % 2)}", n % 2) for n in range(200)]
        + [(None, 0)],
    )
    first, second = (
        toxicity.fit_toxicity(
            docs.repartition(n), labels.union(labels), max_examples=80
        )
        for n in (1, 5)
    )
    assert np.array_equal(first.terms, second.terms) and np.array_equal(
        first.weights, second.weights
    )
    assert predict_labels(first, ["grumk", "the"]) == [True, False]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_data_dir
):
    scores_df = queries.toxicity_scores(spark, large_data_dir).join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    labels, predictions = np.array(
        collect_tuples(scores_df.filter("held_out"), "toxic", "predicted")
    ).T
    assert (
        predictions[labels == 1].mean() > 0.9 and predictions[labels == 0].mean() < 0.01
    )
