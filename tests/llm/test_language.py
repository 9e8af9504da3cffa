"""The languages in these tests are synthetic, each generated from its own set of syllables."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.samples import make_documents_df, generate_text, with_conflicting_columns
from tests.support import make_df, collect_tuples
from vitrine.llm import language, queries
from vitrine.sources.tables import read_table

ALPHABETS = {f"l{n:02}": "abcdefghijklmnop" for n in range(11)} | {
    "greek": "αβγδεζηθ",
    "kana": "あいうえおかきく",
}


def generate_sentence(lang, n_words, seed):
    rng = random.Random(lang)
    return generate_text(
        n_words, seed, ["".join(rng.choices(ALPHABETS[lang], k=3)) for _ in range(12)]
    )


def table(spark, pairs):
    return make_df(
        spark, "documents", [{"lang": lang, "text": text} for lang, text in pairs]
    )


@pytest.fixture(scope="module")
def training(spark):
    pairs = [
        (lang, generate_sentence(lang, 80, seed))
        for lang in ALPHABETS
        for seed in range(30)
    ]
    noisy_pairs = [(lang, generate_sentence("l00", 60, 99)) for lang in ALPHABETS]
    return table(
        spark, [*pairs, *noisy_pairs, (None, "zzz"), ("l01", None), ("mute", "123")]
    )


@pytest.fixture(scope="module")
def filters(training):
    return language.fit_languages(training)


def test_identifies_more_languages_than_fit_in_one_mask_byte(spark, filters):
    assert filters.languages == tuple(sorted(ALPHABETS)) and len(filters.masks) == 2
    unseen = table(
        spark,
        [
            (lang, generate_sentence(lang, 6, seed).upper())
            for lang in ALPHABETS
            for seed in range(100, 120)
        ],
    )
    rows = collect_tuples(
        language.with_language(unseen, filters), "lang", "lang_pred", "lang_score"
    )
    assert all(
        lang == predicted and 0.8 < score <= 1 for lang, predicted, score in rows
    )


def test_scores_correct_for_false_positives_in_undersized_filters(training, filters):
    small_filters = language.fit_languages(training, n_slots=1024)
    texts = pa.array([generate_sentence("kana", 3000, 500)])
    assert small_filters.false_positive_rates.max() > 0.3
    assert abs((small_filters.shares(texts) - filters.shares(texts)).mean()) < 0.06
    assert small_filters.identify(texts)[0]["language"].as_py() == "kana"


def test_long_text_is_not_truncated(filters):
    text = f"{generate_sentence('l03', 200_000, 1)} {generate_sentence('greek', 300_000, 2)}"
    assert filters.identify(pa.array([text]))[0]["language"].as_py() == "greek"


def test_handles_texts_without_letters_duplicate_rows_and_extra_columns(spark, filters):
    greek_text = generate_sentence("greek", 20, 200)
    docs = make_documents_df(
        spark,
        [None, "", "12 ?! ́😀", "ЖЮЯ", greek_text, greek_text],
        ids=[None, 1, 2, 3, 4, 4],
    )
    docs = with_conflicting_columns(docs, "lang_pred", "guess", "row")
    rows = collect_tuples(
        language.with_language(docs, filters), "doc_id", "lang_pred", "lang_score"
    )
    assert rows[:3] == [(None, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert rows[3][1] in ALPHABETS and rows[3][2] == 0 and rows[4] == rows[5]
    assert collect_tuples(language.filter_by_language(docs, filters)) == collect_tuples(
        docs.filter("doc_id = 4")
    )
    assert (
        collect_tuples(
            language.filter_by_language(
                docs, filters, wanted=["kana", "und"], min_score=0.1
            )
        )
        == []
    )


def test_ties_are_broken_alphabetically(spark):
    tied_filters = language.fit_languages(
        table(spark, [("y", "same words"), ("x", "same words")])
    )
    assert tied_filters.identify(pa.array(["same"]))[0].as_py() == {
        "language": "x",
        "score": 1,
    }


def test_language_is_undetermined_without_training_data(spark):
    empty_filters = language.fit_languages(make_documents_df(spark, []))
    assert collect_tuples(
        language.with_language(make_documents_df(spark, ["words"]), empty_filters),
        "lang_pred",
    ) == [("und",)]
    assert (
        collect_tuples(
            language.filter_by_language(make_documents_df(spark, []), empty_filters)
        )
        == []
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).filter("held_out")
    rows = collect_tuples(
        predictions.join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert np.mean([lang == lang_pred for lang, lang_pred in rows]) > 0.99


def test_filters_match_exact_ngram_sets(spark, small_data_dir):
    def extract_ngrams(text):
        words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
        return [
            word[i : i + n]
            for word in words
            for n in language.GRAM_LENGTHS
            for i in range(len(word) - n + 1)
        ]

    docs = collect_tuples(
        read_table(spark, small_data_dir, "documents"), "doc_id", "lang", "text"
    )
    counts = defaultdict(Counter)
    for doc_id, lang, text in docs:
        counts[lang].update(
            extract_ngrams(text) if zlib.crc32(str(doc_id).encode()) % 4 != 2 else []
        )
    totals = {lang: counts[lang].total() for lang in sorted(counts)}

    def is_frequent(ngram, lang):
        max_frequency = max(
            counts[other][ngram] / total for other, total in totals.items()
        )
        return counts[lang][ngram] / totals[lang] >= max(
            language.MIN_FREQUENCY, max_frequency * language.MIN_RELATIVE_FREQUENCY
        )

    profiles = {
        lang: {ngram for ngram in counts[lang] if is_frequent(ngram, lang)}
        for lang in totals
    }
    actual = collect_tuples(
        queries.document_languages(spark, small_data_dir),
        "doc_id",
        "lang_pred",
        "score",
    )
    for (_, _, text), (_, predicted, score) in zip(docs, actual, strict=True):
        hit_rates = {
            lang: np.mean([ngram in profiles[lang] for ngram in extract_ngrams(text)])
            for lang in totals
        }
        assert predicted == max(
            hit_rates, key=hit_rates.get
        ) and score == pytest.approx(hit_rates[predicted], abs=1e-3)
