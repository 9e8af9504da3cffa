"""Update the lexical index incrementally and retrieve context for incoming questions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrine.functions.prompts import CONTEXT_TEMPLATE
from vitrine.operators import bm25
from vitrine.operators.retrieval import Retriever
from vitrine.operators.skew import join_lookup
from vitrine.plans.search import DIMENSIONS
from vitrine.sources.buckets import collect_bucket_ids, by_bucket, read_buckets
from vitrine.sources.tables import SCHEMAS, write_table
from vitrine.storage import stage
from vitrine.streaming.sinks import StreamJob
from vitrine.streaming.tables import AppendTable, AggregateTable

TERM_SCHEMA = "corpus_id bigint, term string, df bigint, total_tf bigint"
CORPUS_SCHEMA = "corpus_id bigint, n_passages bigint, total_terms bigint"
STORE_SCHEMA = f"{SCHEMAS['passages']}, term_counts array<struct<term: string, tf: int>>, n_terms bigint"
PROMPT_SCHEMA = "question_id bigint, asked_at timestamp, n_passages int, prompt string"


class TermStatistics(StreamJob):
    """Incrementally updates the ``terms`` and ``corpora`` tables from incoming passages."""

    def start(self, passages: DataFrame) -> list[StreamingQuery]:
        """Consume a stream of new passages. Each batch adds its own counts, so the query is stateless."""
        return [self._each_batch(bm25.term_bags(passages), "statistics", self._add)]

    def read(self) -> DataFrame:
        """Return counts and ``idf`` per corpus and term. IDF is computed on read because every passage changes it."""
        idf = bm25.inverse_document_frequency(F.col("df"), F.col("n_passages"))
        terms_df = join_lookup(
            self._terms.read(), self._corpora.read(), ["corpus_id"], salt_by=["term"]
        )
        return terms_df.select("corpus_id", "term", "df", "total_tf", idf.alias("idf"))

    def _add(self, term_bags_df: DataFrame, batch_id: int) -> None:
        self._corpora.add(bm25.corpus_statistics(term_bags_df), batch_id)
        self._terms.add(bm25.term_statistics(term_bags_df), batch_id)

    @property
    def _terms(self) -> AggregateTable:
        return AggregateTable(
            self.spark, f"{self.folder}/terms", TERM_SCHEMA, ["corpus_id", "term"]
        )

    @property
    def _corpora(self) -> AggregateTable:
        return AggregateTable(
            self.spark, f"{self.folder}/corpora", CORPUS_SCHEMA, ["corpus_id"]
        )


class QuestionPrompts(StreamJob):
    """Appends a prompt for each incoming question to the ``prompts`` table."""

    def start(
        self,
        questions: DataFrame,
        passages: DataFrame,
        template: str = CONTEXT_TEMPLATE,
        dimensions: int = DIMENSIONS,
    ) -> list[StreamingQuery]:
        """Consume a stream of questions against static ``passages``, which are indexed on first start only.

        The index is partitioned by a hash bucket of the corpus ID. Each batch reads only the buckets its questions
        need, once, and stages the matching corpora for reuse across the retrieval steps.
        """
        index_path, n_buckets = self._saved_once(
            "index", passages, partial(_save_index, passages)
        )

        def append_prompts(batch_df: DataFrame, batch_id: int) -> None:
            prompts_df = _load_retriever(
                batch_df, index_path, n_buckets, dimensions
            ).with_prompt(batch_df, template)
            self._prompts.append(
                prompts_df.select("question_id", "asked_at", "n_passages", "prompt"),
                batch_id,
            )

        return [self._each_batch(questions, "prompts", append_prompts)]

    def read(self) -> DataFrame:
        """Return one row per question."""
        return self._prompts.read()

    @property
    def _prompts(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/prompts", PROMPT_SCHEMA)


def _save_index(passages: DataFrame, folder: str, n_buckets: int) -> None:
    bucket_by_corpus = partial(by_bucket, keys=["corpus_id"], n_buckets=n_buckets)
    store_df = bm25.term_bags(passages, carry=["text", "embedding"]).to(
        StructType.fromDDL(STORE_SCHEMA)
    )
    store_df = write_table(bucket_by_corpus(store_df), folder, "passages", ["bucket"])
    write_table(
        bucket_by_corpus(bm25.term_statistics(store_df)), folder, "terms", ["bucket"]
    )


def _load_retriever(
    questions: DataFrame, folder: str, n_buckets: int, dimensions: int
) -> Retriever:
    buckets = collect_bucket_ids(questions, ["corpus_id"], n_buckets)
    corpora_df = questions.select("corpus_id").distinct()

    def read_index_table(name: str, schema: str, salt_col: str) -> DataFrame:
        df = read_buckets(questions.sparkSession, f"{folder}/{name}", schema, buckets)
        return join_lookup(df, corpora_df, ["corpus_id"], [salt_col], "left_semi")

    store_df = stage(
        read_index_table("passages", STORE_SCHEMA, "passage_id"), "asked-corpora"
    )
    index = bm25.LexicalIndex(
        store_df,
        read_index_table("terms", TERM_SCHEMA, "term"),
        bm25.corpus_statistics(store_df),
    )
    return Retriever(store_df, store_df, index, dimensions)
