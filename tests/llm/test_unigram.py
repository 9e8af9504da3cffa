import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.samples import (
    make_documents_df,
    generate_text,
    generate_tokenizer_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, random_texts, collect_tuples
from vitrine.llm import queries, unigram
from vitrine.llm.vocabularies import tokenizer_path
from vitrine.sources.tables import read_table

# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECES_FILE)


@pytest.fixture(scope="module")
def library_count(model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    model = Unigram(
        [
            (processor.id_to_piece(i), processor.get_score(i))
            for i in range(len(processor))
        ],
        0,
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def test_token_counts_match_tokenizers_library(spark, model_file, library_count):
    texts = generate_tokenizer_texts()
    counts_df = unigram.with_token_count(make_documents_df(spark, texts), model_file)
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(library_count, texts))
    )


def test_token_counts_match_sentencepiece_best_lattice_path(
    spark, model_file, tmp_path
):
    (unigram_path := tmp_path / "unigram.model").write_bytes(
        Path(model_file).read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    )
    # SentencePiece sums scores in float32, so avoid the standalone space token: its -1e9 score would dominate the sum.
    texts = [f"{generate_text(60, seed)}, Über42!" for seed in range(200)]
    # Use nbest_encode: with these scores, the default encoder does not always return the top-ranked lattice path.
    model = SentencePieceProcessor(model_file=str(unigram_path))
    expected = [len(model.nbest_encode(text, nbest_size=2)[0]) for text in texts]
    counts_df = unigram.with_token_count(
        make_documents_df(spark, texts), str(unigram_path)
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_segmentation_tie_break_prefers_longer_last_piece():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "d": -1, "cd": -2, "abc": -3}
    assert unigram.PieceCounter(scores, False).count(pa.array(["abcd"])).tolist() == [3]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_in_random_vocabularies(byte_fallback):
    texts = random_texts("aabbc▁é語", 200, 25)
    reserved_pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    for seed in range(30):
        rng = random.Random(seed)
        pieces = {
            rng.choice(["", "▁", "▁▁"]) + piece
            for piece in random_texts("abcé", 25, 4, seed)
        }
        scores = {
            piece: -float(rng.randint(1, 3)) for piece in sorted(pieces - {""} | {"▁"})
        }
        model = Unigram([*reserved_pieces, *scores.items()], 0, byte_fallback)
        counts = unigram.PieceCounter(scores, byte_fallback).count(pa.array(texts))
        assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, model_file):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "a", None], ids=[1, 1, None]),
        "n_tokens",
        "words",
    )
    actual = collect_tuples(
        unigram.with_token_count(docs, model_file), "doc_id", "n_tokens", "words"
    )
    assert actual == [(None, 0, "words"), (1, 1, "words"), (1, 1, "words")]
    assert (
        collect_tuples(
            unigram.with_token_count(make_documents_df(spark, []), model_file)
        )
        == []
    )


def test_counts_tokens_in_shared_documents_without_hash_shuffle(
    spark, small_data_dir, library_count
):
    docs = collect_tuples(
        read_table(spark, small_data_dir, "documents"), "doc_id", "text"
    )
    counts_df = queries.token_counts(spark, small_data_dir)
    assert collect_tuples(counts_df) == [
        (doc_id, library_count(text)) for doc_id, text in docs
    ]
    assert "hashpartitioning" not in get_executed_plan(counts_df)
