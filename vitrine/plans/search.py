"""Search and retrieval-augmented generation (RAG) over passages with precomputed embeddings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.prompts import (
    CONTEXT_TEMPLATE,
    SYSTEM_MESSAGE,
    build_chat_request,
)
from vitrine.functions.text import has_text
from vitrine.functions.vectors import has_direction
from vitrine.models import Embedder, Generator
from vitrine.models.hashing import load_hashing_embedder
from vitrine.models.quoting import load_quoting_model
from vitrine.operators import reranking
from vitrine.operators.bm25 import LexicalIndex
from vitrine.operators.cell_search import approximate_nearest, search_cells
from vitrine.operators.cells import Cells, fit_cells, with_cell
from vitrine.operators.inference import with_embedding
from vitrine.operators.nearest import nearest_passages
from vitrine.operators.ordering import top_per_group
from vitrine.operators.reply_store import N_COMMITS, ReplyStore
from vitrine.operators.retrieval import Retriever
from vitrine.operators.skew import repartition_if_small
from vitrine.operators.tiles import with_single_corpus_id
from vitrine.session import limit_arrow_batch_size
from vitrine.sources.tables import append_files, read_table, write_table
from vitrine.storage import glob_paths, new_folder, scratch_folder, scratch_scope

# Dimensionality of the stored question and passage embeddings.
DIMENSIONS = 64
TEMPERATURE = 0.1
CELL_SCHEMA = "passage_id bigint, embedding array<float>, similarity double, cell int"


def write_prompts(
    passages: DataFrame,
    questions: DataFrame,
    output_folder: str,
    template: str = CONTEXT_TEMPLATE,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Build a prompt with retrieved context for each question. Overwrites and returns the ``prompts`` table."""
    prompts_df = Retriever.of(passages, dimensions).with_prompt(questions, template)
    with limit_arrow_batch_size(questions.sparkSession):
        return write_table(
            prompts_df.select("question_id", "n_passages", "prompt"),
            output_folder,
            "prompts",
        )


def answer_questions(
    passages: DataFrame,
    questions: DataFrame,
    output_folder: str,
    load_model: Callable[[], Generator] = load_quoting_model,
    dimensions: int = DIMENSIONS,
    template: str = CONTEXT_TEMPLATE,
    n_commits: int = N_COMMITS,
    system: str = SYSTEM_MESSAGE,
    temperature: float = TEMPERATURE,
    model_name: str | None = None,
) -> DataFrame:
    """Answer each question using its retrieved context. Appends to ``answers`` and returns the latest answers."""
    generation_args = (load_model, template, n_commits, system, temperature, model_name)
    return store_answers(
        Retriever.of(passages, dimensions), questions, output_folder, *generation_args
    ).drop("n_passages")


def store_answers(
    retriever: Retriever,
    questions: DataFrame,
    output_folder: str,
    load_model: Callable[[], Generator] = load_quoting_model,
    template: str = CONTEXT_TEMPLATE,
    n_commits: int = N_COMMITS,
    system: str = SYSTEM_MESSAGE,
    temperature: float = TEMPERATURE,
    model_name: str | None = None,
) -> DataFrame:
    """Generate and store answers, then return the latest answer per question across all runs.

    Responses are cached in a ``ReplyStore`` under ``reply_store``, so the model is called only for new questions or
    when the question text, context, template, system message, temperature or model changes. Each run appends only
    new or changed rows to the ``answers`` table, in its own ``run`` partition.
    """
    spark = questions.sparkSession
    path = f"{output_folder}/answers"
    store = ReplyStore(
        f"{output_folder}/reply_store",
        load_model,
        {"temperature": temperature},
        model_name,
    )
    n_runs = len(glob_paths(spark, f"{path}/run=*"))
    with scratch_scope(spark):
        messages = build_chat_request(F.col("prompt"), system).alias("messages")
        requests_df = retriever.with_prompt(questions, template).select(
            "question_id", "n_passages", messages
        )
        answers_df = store.with_reply(
            requests_df, "answer", "messages", ["question_id"], n_commits
        )

        def read_latest_answers() -> DataFrame:
            stored_df = spark.read.schema(
                f"{answers_df.schema.toDDL()}, run int"
            ).parquet(path)
            return (
                top_per_group(stored_df, ["question_id"], [F.desc("run")], 1)
                if n_runs
                else stored_df
            )[answers_df.columns]

        append_files(
            answers_df.exceptAll(read_latest_answers()) if n_runs else answers_df,
            f"{path}/run={n_runs}",
        )
    return read_latest_answers()


def embed_passages(
    passages: DataFrame,
    output_folder: str,
    load_model: Callable[[], Embedder] = load_hashing_embedder,
) -> DataFrame:
    """Compute a text embedding for each passage. Overwrites and returns the ``vectors`` table."""
    text = F.col("text")
    embedded_df = with_embedding(
        repartition_if_small(passages), "vector", text, load_model
    ).withColumn("has_text", has_text(text))
    return write_table(
        embedded_df.select("passage_id", "has_text", "vector"), output_folder, "vectors"
    )


def organize_vectors(
    passages: DataFrame,
    output_folder: str,
    n_cells: int = 16,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Cluster embeddings into an inverted file (IVF) index and return each passage's cell and similarity.

    Overwrites the ``centres`` and ``vectors`` tables. ``vectors`` is partitioned by cell.
    """
    vectors_df = passages.filter(has_direction(F.col("embedding"), dimensions)).select(
        "passage_id", "embedding"
    )
    cells = fit_cells(vectors_df, n_cells)
    write_table(cells.as_table(passages.sparkSession), output_folder, "centres")
    # Rebalance so each small cell is written as one file and large cells are split across tasks.
    clustered_df = with_cell(vectors_df, cells).hint("rebalance", "cell")
    return write_table(
        clustered_df, output_folder, "vectors", folder_per=["cell"]
    ).select("passage_id", "cell", "similarity")


def search_organized(
    questions: DataFrame,
    index_folder: str,
    output_folder: str,
    n_probes: int = 3,
    k: int = 5,
) -> DataFrame:
    """Probe the nearest cells of an index built by ``organize_vectors``. Overwrites and returns ``hits``.

    The search is approximate unless ``n_probes`` is at least the number of cells.
    """
    spark = questions.sparkSession
    cells = Cells.from_table(spark.read.parquet(f"{index_folder}/centres"))
    clustered_df = spark.read.schema(CELL_SCHEMA).parquet(f"{index_folder}/vectors")
    return write_table(
        search_cells(questions, clustered_df, cells, n_probes, k), output_folder, "hits"
    )


def bm25_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each corpus's BM25 index in a new folder and return the postings."""
    return LexicalIndex.build(
        _read_passages(spark, data_dir), new_folder(spark, "lexical-index")
    ).postings()


def bm25_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per question by BM25 score."""
    index = LexicalIndex.build(
        _read_passages(spark, data_dir), scratch_folder(spark, "lexical-index")
    )
    return index.search(_read_questions(spark, data_dir))


def bm25_store_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five BM25 hits per question across all corpora, pruning blocks that cannot contain one."""
    index = LexicalIndex.build(
        with_single_corpus_id(_read_passages(spark, data_dir)),
        scratch_folder(spark, "lexical-index"),
    )
    return index.search(
        with_single_corpus_id(_read_questions(spark, data_dir)), prune_above=0
    )


def dense_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest passages per question by exact cosine similarity."""
    return nearest_passages(
        _read_questions(spark, data_dir), _read_passages(spark, data_dir), DIMENSIONS
    )


def approx_dense_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors per question across all corpora, avoiding a brute-force search."""
    hits_df = approximate_nearest(
        _read_questions(spark, data_dir), _read_passages(spark, data_dir), DIMENSIONS
    )
    return hits_df.select("question_id", "passage_id", "rank", "score")


def mmr_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five of each question's nearest passages by maximal marginal relevance (MMR)."""
    return reranking.diversify(
        dense_topk(spark, data_dir), _read_passages(spark, data_dir)
    )


def merge_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave each question's dense and lexical hits."""
    return _build_retriever(spark, data_dir).merged_hits(
        _read_questions(spark, data_dir)
    )


def redundancy_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates and near-duplicates from each question's merged hits."""
    return _build_retriever(spark, data_dir).distinct_hits(
        _read_questions(spark, data_dir)
    )


def retriever_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much the dense and lexical retrievers each contribute to the contexts, per corpus."""
    return _build_retriever(spark, data_dir).contribution(
        _read_questions(spark, data_dir)
    )


def context_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder each question's nearest passages so the highest ranked are at the start and end of the context."""
    reordered_df = reranking.best_at_the_ends(
        reranking.gather(dense_topk(spark, data_dir), "rank")
    )
    return reranking.numbered(reordered_df, "slot", ["passage_id", "rank"])


def context_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's lexical hits into a single context string."""
    hits_df = reranking.look_up(
        bm25_topk(spark, data_dir), _read_passages(spark, data_dir), "text"
    )
    hit_lists_df = reranking.for_every_question(
        _read_questions(spark, data_dir), reranking.gather(hits_df, "rank")
    )
    return reranking.with_context(hit_lists_df).select(
        "question_id", "n_passages", "context"
    )


def rag_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``write_prompts`` with a new output folder."""
    return write_prompts(
        _read_passages(spark, data_dir),
        _read_questions(spark, data_dir),
        new_folder(spark, "prompts"),
    )


def rag_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``answer_questions`` with a new output folder."""
    return answer_questions(
        _read_passages(spark, data_dir),
        _read_questions(spark, data_dir),
        new_folder(spark, "answers"),
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``embed_passages`` with a new output folder."""
    return embed_passages(
        _read_passages(spark, data_dir), new_folder(spark, "embeddings")
    )


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``organize_vectors`` with a new output folder."""
    return organize_vectors(
        _read_passages(spark, data_dir), new_folder(spark, "vector-cells")
    )


def _read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passages")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _build_retriever(spark: SparkSession, data_dir: str) -> Retriever:
    return Retriever.of(_read_passages(spark, data_dir), DIMENSIONS)
