import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    make_documents_df,
    generate_text,
    generate_tokenizer_texts,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST,
    get_executed_plan,
    session_settings,
    collect_tuples,
)
from vitrine.llm import chunk_reuse, queries
from vitrine.llm.texts import flat
from vitrine.llm.vocabularies import byte_bpe, read_byte_bpe, tokenizer_path
from vitrine.sources.tables import read_table


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_ids_match_reference_regardless_of_chunk_boundaries(
    spark, bpe_file, tokenizer
):
    texts = generate_tokenizer_texts()
    texts += [f"{n} {text} {n}" for n, text in enumerate(texts[:150]) if text]
    encoded = chunk_reuse.encode_documents(
        make_documents_df(spark, texts), bpe_file, chunk_bytes=32, decode=True
    )
    expected = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert collect_tuples(encoded.drop("n_reused_bytes")) == [
        (n, len(enc.ids), packed(enc.ids), text or "")
        for n, (text, enc) in enumerate(zip(texts, expected))
    ]


def test_chunked_encoding_requires_boundary_repair(bpe_file, tokenizer):
    text = generate_text(2000)
    bpe = byte_bpe(read_byte_bpe(bpe_file))
    chunks = chunk_reuse.Chunks.of(pa.array([text]), 64)
    ids, _ = bpe.encode(chunks.data, chunks.offsets)
    assert (
        ids.tolist()
        != tokenizer.encode(text).ids
        == chunk_reuse.repair_chunk_boundaries(bpe, chunks, ids)[0].tolist()
    )


def test_unicode_character_classes_match_reference(bpe_file, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    texts = [
        "".join(f"{chr(code)}'s {chr(code)} \n" for code in code_points[i::500])
        for i in range(500)
    ]
    ids, _ = byte_bpe(read_byte_bpe(bpe_file)).encode(*flat(pa.array(texts)))
    assert ids.tolist() == [
        token for enc in tokenizer.encode_batch_fast(texts) for token in enc.ids
    ]


def test_shared_passage_is_reused_at_any_offset(spark, bpe_file):
    passage = generate_text(1500, seed=1)
    texts = [f"{generate_text(n * 37, seed=n + 2)} {passage} {n}" for n in range(5)] + [
        generate_text(1500, seed=99)
    ]
    encoded = chunk_reuse.encode_documents(make_documents_df(spark, texts), bpe_file)
    *rows_with_passage, unrelated_row = collect_tuples(
        encoded, "doc_id", "n_reused_bytes"
    )
    assert all(
        0.8 * len(passage) < n_reused <= len(passage) + 2
        for _, n_reused in rows_with_passage
    )
    assert unrelated_row == (5, 0)


def test_high_frequency_passage_is_reused_via_salted_join(spark, bpe_file, tokenizer):
    passage = generate_text(60, seed=1)
    texts = [f"{n} {passage}" for n in range(5000)]
    with session_settings(spark, NO_BROADCAST):
        encoded = chunk_reuse.encode_documents(
            make_documents_df(spark, texts), bpe_file, chunk_bytes=32
        )
        assert re.search(
            r"hashpartitioning\(digest#\w+, _shard#", get_executed_plan(encoded)
        )
        _, ids, n_reused = zip(
            *collect_tuples(encoded, "doc_id", "token_ids", "n_reused_bytes")
        )
    assert list(ids) == [packed(enc.ids) for enc in tokenizer.encode_batch_fast(texts)]
    assert min(n_reused) > len(passage) / 2


def test_texts_are_shuffled_once(spark, small_data_dir, bpe_file):
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        plan = get_executed_plan(
            chunk_reuse.encode_documents(
                read_table(spark, small_data_dir, "documents"), bpe_file
            )
        )
    assert plan.count("documents.parquet") == 1 and "ReusedExchange" in plan


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(
    spark, bpe_file, tokenizer
):
    docs = make_documents_df(spark, ["a b", "a b", "c", "d"], ids=[1, 1, 1, None])
    docs = with_conflicting_columns(docs, "row_key", "digest", "size", "token_ids")
    expected = [
        (n, packed(tokenizer.encode(text).ids))
        for n, text in [(None, "d"), (1, "a b"), (1, "a b"), (1, "c")]
    ]
    assert (
        collect_tuples(
            chunk_reuse.encode_documents(docs, bpe_file), "doc_id", "token_ids"
        )
        == expected
    )
    assert (
        chunk_reuse.encode_documents(make_documents_df(spark, []), bpe_file).count()
        == 0
    )


def test_decoding_arbitrary_ids_matches_reference(spark, bpe_file, tokenizer):
    rng = np.random.default_rng(0)
    id_lists = [
        [],
        [50256],
        [60_000, 64],
        *(
            rng.integers(0, high, 40).tolist()
            for high in (256, 50257)
            for _ in range(50)
        ),
    ]
    df = spark.createDataFrame(
        [*enumerate(map(packed, id_lists)), (999, None)], "n int, token_ids binary"
    )
    expected = [
        (n, tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert collect_tuples(chunk_reuse.with_decoded(df, bpe_file), "n", "decoded") == [
        *expected,
        (999, ""),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(tokenizer_path("word_bpe_49k.json"))


def test_sample_documents_round_trip(spark, small_data_dir, tokenizer):
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, small_data_dir, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text).ids
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_tuples(
            queries.encoding_digests(spark, small_data_dir).drop("n_reused_bytes")
        )
        == expected
    )
