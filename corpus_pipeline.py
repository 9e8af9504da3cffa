"""From raw documents to training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT_FOLDER``.

The command needs the secret for pseudonyms in the environment variable ``VITRINE_PSEUDONYM_SECRET``.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. All but the last return
the columns that they were given, extra ones included. All read texts of any length whole, judge a row with a null
or repeated id like any other, and give no rows for an empty table.
"""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import language, packing, pseudonyms, simhash, toxicity
from vitrine.llm.queries import (
    BYTE_BPE_FILE,
    SECRET_VARIABLE,
    is_held_out,
    get_pseudonym_secret,
)
from vitrine.llm.vocabularies import tokenizer_path
from vitrine.session import build_session
from vitrine.sources.tables import read_table, fingerprint_inputs, write_table
from vitrine.storage import exists, new_folder, scratch_scope, write_bytes

_log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the ``labels`` table.

    Null and empty texts score as non-toxic.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the ``lang`` column.

    Filtering does not depend on a document's own ``lang``, which may be null, and documents tied between languages
    are kept. If no text with letters has a language label, there is no training data, so all texts with letters are
    kept and a warning is logged.
    """
    filters = language.fit_languages(docs)
    if filters.languages:
        return language.filter_by_language(docs, filters)
    _log.warning(
        "no document names its language, so none is dropped for being in an unknown one"
    )
    return docs.filter(F.col("text").rlike(r"\p{L}"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group: the smallest id, even if that row is duplicated."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars``. No rows are dropped, and null texts stay null."""
    pseudonymized = pseudonyms.pseudonymize(
        docs.select(F.struct("*").alias("doc"), "text"), get_pseudonym_secret()
    )
    n_chars = F.col("doc.n_chars") + F.coalesce(
        F.length("text") - F.length("doc.text"), F.lit(0)
    )
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return pseudonymized.select(updated_doc.alias("doc")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token sequences with power-of-two lengths. A null or empty text yields only the EOS token."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_folder: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences.

    Each stage's output is written as a Parquet table named after the stage, by default in a new shared folder. With
    ``resume``, stages already completed there from identical input files are skipped. Do not resume after changing
    the secret, the tokenizer or the code.
    """
    output_folder = output_folder or new_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = fingerprint_inputs(
        _select_file_metadata(read_table(spark, sf_dir, "labels"))
    )
    for stage_name, stage_fn in STAGES:
        fingerprint = fingerprint_inputs(fingerprint, _select_file_metadata(docs))
        marker_path = f"{output_folder}/{stage_name}/_FROM_{fingerprint}"
        if resume and exists(spark, marker_path):
            _log.info("keeping the finished stage %s", stage_name)
            docs = spark.read.parquet(f"{output_folder}/{stage_name}")
            continue
        with scratch_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), output_folder, stage_name)
        write_bytes(spark, marker_path, b"")
    return docs


def _select_file_metadata(table: DataFrame) -> DataFrame:
    return table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymize and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="where each stage's table is written")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a run on the same files finished",
    )
    options = parser.parse_args()
    if not os.environ.get(SECRET_VARIABLE):
        parser.error(f"set {SECRET_VARIABLE}, or anybody could undo the pseudonyms")
    run(
        build_session("corpus-pipeline"),
        options.data_dir,
        options.output_folder,
        options.resume,
    )
