"""Tests for the review app. All posts and authors are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_df, collect_dicts, collect_tuples, parse_utc
from vitrine.operators.sentiment import cross_validate
from vitrine.plans import feedback
from vitrine.sources.tables import read_table


def make_posts_df(spark, labelled_texts):
    posts = [
        {"post_id": n, "feedback": text, "sentiment": sentiment}
        for n, (text, sentiment) in enumerate(labelled_texts)
    ]
    return make_df(spark, "feedback_posts", posts)


def test_rerun_overwrites_trips_and_appends_feedback(spark, tmp_path):
    post = {
        "feedback": 'it\'s "fine"\n',
        "submitted_at": parse_utc("2024-03-10 02:30:00.9"),
    }
    posts = make_df(
        spark, "feedback_posts", [{"post_id": 1, **post}, {"post_id": 2, **post}]
    )
    pickups = make_df(spark, "pickups", [{"pickup_id": -n} for n in range(150)])
    feedback.run_review_app(
        pickups.limit(3), posts, "review_app", str(tmp_path / "it's here")
    )
    stored_feedback = feedback.run_review_app(pickups, posts, "review_app")
    assert (
        collect_tuples(stored_feedback)
        == [(None, post["feedback"], "2024-03-10 02:30:00")] * 4
    )
    assert collect_tuples(spark.table("review_app.trips"), "pickup_id") == [
        (n,) for n in range(-149, -49)
    ]


def test_reregistering_tables_in_catalog_preserves_existing_rows(spark, folder):
    pickups = make_df(spark, "pickups", [{"pickup_id": 1}])
    posts = make_df(spark, "feedback_posts", [{"post_id": 1}])
    feedback.run_review_app(pickups, posts, "first_session", folder)
    assert feedback.run_review_app(pickups, posts, "next_session", folder).count() == 2


def test_saved_model_handles_long_texts_and_negation(spark, folder):
    training_data = [
        ("good", "POSITIVE"),
        ("not bad", "POSITIVE"),
        ("bad", "NEGATIVE"),
        ("not good", "NEGATIVE"),
    ]
    training_data += [
        ("👍", "POSITIVE"),
        ("awful", "NEGATIVE"),
        ("awful", "positive"),
        (" ", "POSITIVE"),
    ]
    feedback.fit_sentiment(make_posts_df(spark, training_data * 3), folder)
    texts = ["NOT good!", "not bad", "👍", "filler " * 20_000 + "awful", "\xa0", None]
    labels = feedback.label_feedback(
        make_posts_df(spark, [(text, None) for text in texts]), folder, folder
    )
    assert [row[1:] for row in collect_tuples(labels)] == [
        *((True, label) for label in ("NEGATIVE", "POSITIVE", "POSITIVE", "NEGATIVE")),
        *[(False, None)] * 2,
    ]


def test_model_trained_without_labels_defaults_to_positive(spark, folder):
    posts = make_posts_df(spark, [("anything", None), ("...", None)])
    feedback.fit_sentiment(posts, folder)
    assert (
        collect_tuples(feedback.label_feedback(posts, folder, folder), "label")
        == [("POSITIVE",)] * 2
    )


def test_supports_custom_classifier(spark, folder):
    posts = make_posts_df(spark, [("fine", None), ("", None)])
    labels = feedback.classify_feedback(
        posts, lambda: lambda texts: ["NEUTRAL"] * len(texts), folder
    )
    assert collect_tuples(labels) == [(0, True, "NEUTRAL"), (1, False, None)]


def test_cross_validation_has_no_data_leakage(spark):
    """Distinct texts share no tokens, so accuracy above chance would indicate data leakage."""
    labelled_texts = [
        (f"word{n}", ("POSITIVE", "NEGATIVE")[n % 2]) for n in range(200)
    ] * 2
    rows = collect_dicts(cross_validate(make_posts_df(spark, labelled_texts)))
    assert sum(row["predicted"] == row["sentiment"] for row in rows) <= 0.55 * len(rows)


def test_folds_stay_balanced_with_heavily_duplicated_text(spark):
    labelled_texts = [("thanks", "POSITIVE")] * 110 + [
        (f"word{n}", "NEGATIVE") for n in range(390)
    ]
    fold_sizes = Counter(
        row["fold"]
        for row in collect_dicts(cross_validate(make_posts_df(spark, labelled_texts)))
    )
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4] and all(
        90 <= size <= 115 for size in fold_sizes.values()
    )


def test_classifies_shared_posts(spark, data_dir):
    posts = read_table(spark, data_dir, "feedback_posts")
    rows = collect_dicts(
        posts.join(feedback.classify_text(spark, data_dir), "post_id", "full")
    )
    for row in rows:
        assert (
            row["has_text"]
            == bool(brute_force.terms(row["feedback"]))
            == (row["label"] is not None)
        )
    label_matches = [
        row["label"] == row["sentiment"]
        for row in rows
        if row["has_text"] and row["sentiment"]
    ]
    assert sum(label_matches) >= 0.9 * len(label_matches)


def test_held_out_accuracy_on_shared_posts(spark, data_dir, folder):
    posts = read_table(spark, data_dir, "feedback_posts")
    predictions = feedback.evaluate_sentiment(posts.repartition(3), folder)
    assert collect_tuples(predictions) == collect_tuples(
        feedback.sentiment_cross_validation(spark, data_dir)
    )
    grouped_by_text = predictions.join(posts, "post_id").groupBy("feedback")
    distinct_counts = grouped_by_text.agg(
        F.count_distinct("fold", "predicted").alias("n")
    )
    assert distinct_counts.filter("n > 1").count() == 0

    folds = collect_dicts(spark.read.parquet(f"{folder}/accuracy"))
    assert len(folds) == 5 and all(fold["accuracy"] >= 0.85 for fold in folds)
    n_correct = (
        spark.read.parquet(f"{folder}/confusion")
        .filter("sentiment = predicted")
        .agg(F.sum("n_posts"))
        .first()[0]
    )
    assert n_correct == pytest.approx(
        sum(fold["accuracy"] * fold["n_posts"] for fold in folds)
    )
