"""The documents, toxic word and card number in these tests are synthetic."""

import runpy

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_tuples

CARD_NUMBER = "4111111111111111"
CLEAN_DOCS = {n: generate_text(60, n) for n in range(200)} | {
    300: f"{generate_text(60, 300)} {CARD_NUMBER}",
    301: generate_text(50_000, 301),
}
TOXIC_DOCS = {n: f"{generate_text(60, n)} grumk" for n in range(200, 260)}
UNKNOWN_LANGUAGE_DOCS = {400: None, 401: "", 402: "12 34", 403: "ЖЮЯ ЩФЫ"}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[0],
    501: CLEAN_DOCS[1].upper(),
    502: f"{CLEAN_DOCS[301]} the",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "en" if n < 150 else None,
            "n_chars": len(text or ""),
        }
        for n, text in (
            CLEAN_DOCS | TOXIC_DOCS | UNKNOWN_LANGUAGE_DOCS | DUPLICATE_DOCS
        ).items()
    ]
    make_df(spark, "documents", rows + rows[:3]).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n in range(50, 250)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_applies_each_stage_and_keeps_clean_documents(
    spark, tables, folder, tokenizer
):
    sequences = corpus_pipeline.run(spark, tables, folder)
    outputs = {
        name: spark.read.parquet(f"{folder}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for docs in outputs.values()
    )
    assert (
        dict(collect_tuples(outputs["toxicity"], "doc_id", "text"))
        == CLEAN_DOCS | UNKNOWN_LANGUAGE_DOCS | DUPLICATE_DOCS
    )
    assert (
        dict(collect_tuples(outputs["language_id"], "doc_id", "text"))
        == CLEAN_DOCS | DUPLICATE_DOCS
    )
    assert collect_tuples(outputs["simhash_near_dedup"], "doc_id", "text") == list(
        CLEAN_DOCS.items()
    )

    final_texts = dict(collect_tuples(outputs["pii"], "doc_id", "text"))
    assert [n for n in CLEAN_DOCS if final_texts[n] != CLEAN_DOCS[n]] == [
        300
    ] and CARD_NUMBER not in final_texts[300]
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_dicts(outputs["pii"])
    )
    tokens_by_doc = {}
    for doc_id, _, ids in collect_tuples(sequences, "doc_id", "start", "token_ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 0] for n, text in final_texts.items()
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, tables, name, apply
):
    edge_case_docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, CLEAN_DOCS[0]] * 2,
        ids=[*[None, 1] * len(EDGE_CASE_TEXTS), 2, 2],
    ).fillna("en", ["lang"])
    docs = with_conflicting_columns(
        edge_case_docs,
        "row",
        "doc",
        "label",
        "toxicity",
        "guess",
        "member",
        "pii_kinds",
        "length",
    )
    result = apply(spark, docs, tables)
    assert collect_dicts(result)
    if name != "packing":
        assert result.columns == docs.columns and set(collect_tuples(result)) <= set(
            collect_tuples(docs)
        )
    assert collect_dicts(apply(spark, make_documents_df(spark, []), tables)) == []


def test_resume_reruns_only_incomplete_or_stale_stages(
    spark, tables, folder, monkeypatch
):
    calls, failing_stages = [], set()

    def make_stage(index):
        def stage_fn(spark, docs, sf_dir):
            calls.append(index)
            if index in failing_stages:
                raise InterruptedError
            return docs.filter(docs["doc_id"] > 500)

        return f"stage_{index}", stage_fn

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, range(3))))
    corpus_pipeline.run(spark, tables, folder)
    failing_stages.add(1)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tables, folder)
    failing_stages.clear()
    for _ in range(2):
        assert collect_tuples(
            corpus_pipeline.run(spark, tables, folder, resume=True), "doc_id"
        ) == [(501,), (502,)]
    assert calls == [0, 1, 2, 0, 1, 1, 2]


def test_corpus_without_language_labels_keeps_texts_with_letters(spark, tables, caplog):
    filtered = corpus_pipeline.drop_unknown_languages(
        spark, make_documents_df(spark, [CLEAN_DOCS[0], None, "12"]), tables
    )
    assert (
        collect_tuples(filtered, "text") == [(CLEAN_DOCS[0],)]
        and "no document names its language" in caplog.text
    )


def test_cli_requires_pseudonym_secret(tables, folder, monkeypatch, capsys):
    monkeypatch.delenv(corpus_pipeline.SECRET_VARIABLE, raising=False)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", tables, folder])
    with pytest.raises(SystemExit):
        runpy.run_path(corpus_pipeline.__file__, run_name="__main__")
    assert corpus_pipeline.SECRET_VARIABLE in capsys.readouterr().err
