"""Tests that Python worker memory stays bounded regardless of input size. All test data is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.support import make_df, collect_tuples
from vitrine.functions import scripts
from vitrine.operators.arrow_arrays import BYTES_PER_CHUNK, iter_chunks
from vitrine.plans import launches
from vitrine.session import BYTES_PER_BATCH, limit_arrow_batch_size


def test_iter_chunks_preserves_order_and_keeps_oversized_rows_intact():
    texts = pa.array(
        [None, "x" * 3 * BYTES_PER_CHUNK, *(f"{n:9999}" for n in range(500))]
    )
    chunks = list(iter_chunks(texts, pa.array(range(len(texts)))))
    assert [pa.concat_arrays(column) for column in zip(*chunks)] == [
        texts,
        pa.array(range(len(texts))),
    ]
    assert all(
        len(text_chunk) == 1 or text_chunk.nbytes <= BYTES_PER_CHUNK
        for text_chunk, _ in chunks
    )


def test_limit_arrow_batch_size_restores_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with limit_arrow_batch_size(spark):
        with limit_arrow_batch_size(spark):
            pass
        assert spark.conf.get(config_key) == str(BYTES_PER_BATCH)
    assert spark.conf.get(config_key, None) is None


def test_rewriting_large_batch_has_bounded_peak_memory():
    page = "<p>" + "x" * 20_000 + "</p><script>fetch('%s/a')</script>"
    columns = [pa.array([value] * 1000) for value in (page % "", "/base", True)]
    tracemalloc.start()
    try:
        rewritten, (_, peak) = (
            scripts._rewrite_all(*columns),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        rewritten.to_pylist() == [{"content": page % "/base", "n_rewritten": 1}] * 1000
    )
    assert peak < 4 * BYTES_PER_CHUNK


def test_rebase_served_files_limits_arrow_batch_size(spark, folder, monkeypatch):
    def report_batch_size(
        contents: pa.Array, base_paths: pa.Array, is_page: pa.Array
    ) -> pa.Array:
        sizes = pa.array([contents.nbytes] * len(contents))
        return pa.StructArray.from_arrays([contents, sizes], ["content", "n_rewritten"])

    monkeypatch.setattr(scripts, "_rewrite_all", report_batch_size)
    script = {
        "base_path": "/base",
        "content_type": "text/javascript",
        "content": "fetch('/a');" * 2000,
    }
    files_df = make_df(
        spark, "served_files", [script | {"served_id": n} for n in range(500)]
    ).coalesce(1)
    sizes = [
        size
        for (size,) in collect_tuples(
            launches.rebase_served_files(files_df, folder), "n_script_links"
        )
    ]
    assert len(sizes) == 500 and max(sizes) < 1.1 * BYTES_PER_BATCH
