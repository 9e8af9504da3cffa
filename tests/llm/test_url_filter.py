"""All URLs in these tests are synthetic and use domains reserved for examples."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    get_executed_plan,
    session_settings,
    collect_tuples,
)
from vitrine.llm import url_filter

RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked int"


def split_host_and_path(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def find_best_rule(url, rules):
    host, path = split_host_and_path(url)
    matching_rules = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(matching_rules)[:1:-1] if matching_rules else (None, "allow")


def generate_labelled_urls(seeds):
    """Yield ``(url, label)`` pairs where one keyword is blocked only in the host and the other only in the path."""
    cases = [
        ("grumk", "", 1),
        ("", "zqfoul", 1),
        ("zqfoul", "", 0),
        ("", "grumk", 0),
        ("", "", 0),
    ]
    for seed in seeds:
        host_keyword, path_keyword, label = cases[seed % len(cases)]
        site, folder, page = generate_text(3, seed).split()
        yield f"https://{site}{host_keyword}.example.org/{folder}/{path_keyword}{page}", label


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_url_model(
        spark.createDataFrame(
            list(generate_labelled_urls(range(600))), LABELLED_URLS_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def untaught(spark):
    return url_filter.fit_url_model(
        spark.createDataFrame(
            [("http://a.test/", None), ("http://b.test/", 7)], LABELLED_URLS_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return spark.createDataFrame([], RULES_SCHEMA)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_longest_matching_rule_takes_precedence(spark, untaught, settings):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "b", "ab", ""], k=rng.randint(0, 2)),
                rng.choice(["test", "atest"]),
            ]
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/X"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    urls = [
        f"http://{generate_host().upper()}{generate_path()}{rng.choice(['', '?u=//a.test/x', '#/x'])}"
        for _ in range(2000)
    ]
    with session_settings(spark, settings):
        verdicts_df = url_filter.with_verdict(
            make_pages_df(spark, urls),
            spark.createDataFrame(rules, RULES_SCHEMA),
            untaught,
        )
        actual = collect_tuples(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    assert actual == [
        (page_id, *split_host_and_path(url), *find_best_rule(url, rules))
        for page_id, url in enumerate(urls)
    ]


def test_model_classifies_held_out_urls_unless_a_rule_matches(spark, model, no_rules):
    urls, labels = zip(*generate_labelled_urls(range(1000, 1500)))
    verdicts = collect_tuples(
        url_filter.with_verdict(make_pages_df(spark, urls), no_rules, model),
        "page_id",
        "verdict",
    )
    assert (
        np.mean(
            [
                (verdict == "block") == label
                for (_, verdict), label in zip(verdicts, labels)
            ]
        )
        > 0.98
    )
    override_rules = spark.createDataFrame(
        [("Example.org", None, "allow"), (None, "/", "block"), ("", "", "block")],
        RULES_SCHEMA,
    )
    assert url_filter.drop_blocked(
        make_pages_df(spark, urls), override_rules, model
    ).count() == len(urls)


def test_reloaded_model_scores_match_ngram_reference(spark, model, no_rules, folder):
    urls = [
        "https://Grumk.example.org/é😀\n/zqfoul?grumk",
        "a://",
        "http://x.test",
        None,
    ]
    model.save(folder)
    hashing_tf, regression = model.stages
    weights = regression.coefficients.toArray()
    verdicts_df = url_filter.with_verdict(
        make_pages_df(spark, urls), no_rules, PipelineModel.load(folder)
    )
    for url, (_, score) in zip(
        urls, collect_tuples(verdicts_df, "page_id", "block_score"), strict=True
    ):
        texts = {
            prefix: f"^{part}$" for prefix, part in zip("hp", split_host_and_path(url))
        }
        ngrams = {
            prefix + text[i : i + n]
            for prefix, text in texts.items()
            for n in (3, 4, 5)
            for i in range(len(text) - n + 1)
        }
        logit = regression.intercept + sum(
            weights[i] for i in set(map(hashing_tf.indexOf, ngrams))
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark, model):
    long_url = f"http://a.test/{'é/' * 200_000}zqfoul"
    urls = [
        *EDGE_CASE_TEXTS,
        "://",
        "example.com/en/",
        "x://A.test:80?q=y://b/c",
        "http://İ.test#/",
        long_url,
        long_url,
    ]
    pages = with_conflicting_columns(
        make_pages_df(spark, urls),
        "host",
        "row",
        "features",
        "grams",
        "best",
        "prediction",
    )
    rules = spark.createDataFrame([("com", "/", "block")], RULES_SCHEMA)
    verdicts_df = url_filter.with_verdict(pages, rules, model)
    actual = collect_tuples(
        verdicts_df, "page_id", "host", "path", "rule", "row", "features"
    )
    assert actual == [
        (page_id, *split_host_and_path(url), None, "row", "features")
        for page_id, url in enumerate(urls)
    ]
    assert (
        collect_tuples(url_filter.drop_blocked(pages, rules, model))
        == collect_tuples(pages)[:-2]
    )
    assert (
        collect_tuples(url_filter.with_verdict(make_pages_df(spark, []), rules, model))
        == []
    )


def test_fit_handles_no_valid_labels_or_a_single_class(spark, untaught, no_rules):
    pages = make_pages_df(spark, ["http://a.test/"])
    assert collect_tuples(
        url_filter.with_verdict(pages, no_rules, untaught), "block_score", "verdict"
    ) == [(0.5, "allow")]
    single_class_model = url_filter.fit_url_model(
        spark.createDataFrame(
            [("http://a.test/", True)] * 3, "url string, blocked boolean"
        )
    )
    assert collect_tuples(
        url_filter.with_verdict(pages, no_rules, single_class_model), "verdict"
    ) == [("block",)]


def test_rejects_unknown_verdict(spark, untaught):
    rules = spark.createDataFrame([("test", "/", "deny")], RULES_SCHEMA)
    with pytest.raises(Exception, match="not deny"):
        url_filter.with_verdict(
            make_pages_df(spark, ["http://a.test/"]), rules, untaught
        ).collect()


def test_plan_has_no_hash_shuffle_python_udf_or_nested_loop_join(spark, model):
    pages = spark.range(9).selectExpr("concat('http://', id, '.test/') AS url")
    plan = get_executed_plan(
        url_filter.with_verdict(
            pages, spark.createDataFrame([("test", "/", "block")], RULES_SCHEMA), model
        )
    )
    assert not any(
        node in plan for node in ("Exchange hashpartitioning", "Python", "NestedLoop")
    )
