"""Small document and vector tables for tests. All data is synthetic."""

import random

import pyarrow as pa

from tests.support import make_df, random_texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "Ab  cD\x0b\x0ce\r\nf \n",
    "it's they'LL 'd ''ve",
    "a\xa0 b  c\x85\n d　 e\x1f f",
    "x  <|endoftext|> y<|endoftext|><|endoftext",
    "naïve 日本語のテキスト 😀‍😀 \x00 ▁ ﻿ İß",
    "12345 3.14 --- !!!",
    "ab" * 4000,
    " " * 3000 + "end",
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "the",
    "ing",
    "'s",
    "é",
    "語",
    "😀",
    "12",
    ".",
    "<|endoftext|>",
]


def generate_text(
    n_words,
    seed=0,
    syllables=("an", "the", "or", "ing", "st", "ou", "re", "ti", "ble", "wh"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_tokenizer_texts():
    """Return edge-case texts, random texts, and one text too long for a task to process at once."""
    return [
        *EDGE_CASE_TEXTS,
        *random_texts(TEXT_FRAGMENTS, 300, 120),
        (generate_text(3000) + "\n") * 220,
    ]


def make_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return make_df(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)],
    )


def make_vectors_df(
    spark, vectors, column="embedding", element_type=pa.float32(), ids=None
):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, column: pa.array(vectors, pa.list_(element_type))})
    )


def with_conflicting_columns(df, *names):
    """Append a column to ``df`` for each name, with that name as its literal value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))
