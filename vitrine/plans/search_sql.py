"""DuckDB SQL equivalents of the reports in ``search``, using brute-force pairwise comparison."""

from vitrine.plans.logs_sql import WHITESPACE_CHARS

LEXICAL_CTES = f"""
split AS (
    SELECT passage_id, corpus_id, regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+') AS terms FROM passages
), corpora AS (
    SELECT corpus_id, count(*) AS n_passages, avg(len(terms)) AS avg_terms FROM split GROUP BY corpus_id
), postings AS (
    SELECT passage_id, term, corpus_id, count(*) AS tf, n_terms,
           count(*) OVER (PARTITION BY corpus_id, term) AS df, n_passages, avg_terms
    FROM (SELECT *, len(terms) AS n_terms, unnest(terms) AS term FROM split) JOIN corpora USING (corpus_id)
    GROUP BY passage_id, term, corpus_id, n_terms, n_passages, avg_terms
), lexical_scores AS (
    SELECT question_id, passage_id,
           sum(ln(1 + (n_passages - df + 0.5) / (df + 0.5)) * tf * 2.5
               / (tf + 1.5 * (0.25 + 0.75 * n_terms / avg_terms))) AS score
    FROM (SELECT question_id, corpus_id, unnest(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')) AS term FROM questions)
    JOIN postings USING (corpus_id, term)
    GROUP BY question_id, passage_id
), lexical AS (
    SELECT question_id,
           row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, passage_id)::INT AS rank,
           passage_id, score
    FROM lexical_scores QUALIFY rank <= 5
)"""

_IS_VALID_EMBEDDING = "len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64"
_VECTOR = "embedding::DOUBLE[] AS vector, sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda v: v * v))) AS norm"
_COSINE = (
    "coalesce(list_dot_product(a.vector, b.vector) / nullif(a.norm * b.norm, 0), 0)"
)

DENSE_CTES = f"""
asked AS MATERIALIZED (
    SELECT question_id, corpus_id, {_VECTOR} FROM questions WHERE {_IS_VALID_EMBEDDING}
), stored AS MATERIALIZED (
    SELECT passage_id, corpus_id, {_VECTOR} FROM passages WHERE {_IS_VALID_EMBEDDING}
), nearest AS (
    SELECT question_id,
           row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, passage_id)::INT AS rank,
           passage_id, score
    FROM (SELECT question_id, passage_id, {_COSINE} AS score FROM asked a JOIN stored b USING (corpus_id))
    QUALIFY rank <= 20
), alike AS MATERIALIZED (
    SELECT a.passage_id, b.passage_id AS other_id, {_COSINE} AS cosine FROM stored a JOIN stored b USING (corpus_id)
)"""

_MMR_STEP_TEMPLATE = """
picks_{next} AS MATERIALIZED (
    FROM picks_{done} UNION ALL
    SELECT c.question_id, {next}, c.passage_id, c.score
    FROM (FROM nearest ANTI JOIN picks_{done} USING (question_id, passage_id)) c
    JOIN picks_{done} p USING (question_id)
    JOIN alike ON alike.passage_id = c.passage_id AND alike.other_id = p.passage_id
    GROUP BY c.question_id, c.passage_id, c.score
    QUALIFY row_number() OVER (
        PARTITION BY c.question_id ORDER BY round(0.5 * c.score - 0.5 * max(cosine), 6) DESC, c.passage_id) = 1
)"""
_MMR_STEP_CTES = ",".join(
    _MMR_STEP_TEMPLATE.format(done=step, next=step + 1) for step in range(1, 5)
)

HYBRID_CTES = f"""
{LEXICAL_CTES}, {DENSE_CTES}, picks_1 AS (FROM nearest WHERE rank = 1), {_MMR_STEP_CTES}, merged AS MATERIALIZED (
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY rank, retriever)::INT AS merged_rank,
           passage_id, retriever, rank AS source_rank
    FROM (SELECT *, 'dense' AS retriever FROM picks_5 UNION ALL SELECT *, 'lexical' FROM lexical)
), dropped AS (
    SELECT m.question_id, m.merged_rank
    FROM merged m JOIN merged e ON e.question_id = m.question_id AND e.merged_rank < m.merged_rank
    LEFT JOIN alike ON alike.passage_id = m.passage_id AND alike.other_id = e.passage_id
    WHERE e.passage_id = m.passage_id OR cosine > 0.95
), survivors AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY merged_rank)::INT AS rank,
           count(*) OVER (PARTITION BY question_id) AS n
    FROM merged ANTI JOIN dropped USING (question_id, merged_rank)
)"""
_LONG_CONTEXT_ORDER = "if((n - rank) % 2 = 0, rank, 2 * n + 1 - rank)"

POSTINGS = f"WITH {LEXICAL_CTES} FROM postings"

LEXICAL_HITS = f"WITH {LEXICAL_CTES} FROM lexical"

NEAREST_PASSAGES = f"WITH {DENSE_CTES} FROM nearest"

DIVERSE_HITS = f"WITH {HYBRID_CTES} FROM picks_5"

MERGED_HITS = f"WITH {HYBRID_CTES} FROM merged"

DISTINCT_HITS = f"WITH {HYBRID_CTES} SELECT question_id, rank, passage_id, merged_rank FROM survivors"

CONTRIBUTIONS = f"""
WITH {HYBRID_CTES}, listed AS (
    SELECT question_id, count(*) AS n_entries, count(DISTINCT passage_id) AS n_distinct FROM merged GROUP BY ALL
), kept AS (
    SELECT question_id, count(*) FILTER (retriever = 'dense') AS n_dense, count(*) AS n_kept FROM survivors GROUP BY ALL
)
SELECT corpus_id, count(*) AS n_questions, count(*) - count(n_entries) AS n_no_context,
       coalesce(sum(n_entries - n_distinct), 0)::BIGINT AS n_found_by_both,
       coalesce(sum(n_dense), 0)::BIGINT AS n_dense_kept,
       coalesce(sum(n_kept - n_dense), 0)::BIGINT AS n_lexical_kept,
       coalesce(sum(n_entries - n_kept), 0)::BIGINT AS n_dropped
FROM questions LEFT JOIN listed USING (question_id) LEFT JOIN kept USING (question_id)
GROUP BY corpus_id
"""

REORDERED_HITS = f"""
WITH {DENSE_CTES}
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY {_LONG_CONTEXT_ORDER})::INT AS slot, passage_id, rank
FROM (SELECT *, count(*) OVER (PARTITION BY question_id) AS n FROM nearest)
"""

LEXICAL_CONTEXTS = rf"""
WITH {LEXICAL_CTES}
SELECT question_id, count(rank)::INT AS n_passages, coalesce(string_agg(p.text, E'\n\n' ORDER BY rank), '') AS context
FROM questions LEFT JOIN lexical USING (question_id) LEFT JOIN passages p USING (passage_id)
GROUP BY question_id
"""

PROMPTS = rf"""
WITH {HYBRID_CTES}
SELECT question_id, count(rank)::INT AS n_passages,
       E'\n[INST] Here''s some context which might or might not help you answer: '
           || coalesce(string_agg(p.text, E'\n\n' ORDER BY {_LONG_CONTEXT_ORDER}), '')
           || E'\n\nBased on this context, answer this question: ' || q.text || E'\n[/INST]\n' AS prompt
FROM questions q LEFT JOIN survivors USING (question_id) LEFT JOIN passages p USING (passage_id)
GROUP BY question_id, q.text
"""

GLOBAL_HITS = f"""
WITH all_passages AS (SELECT * REPLACE (0 AS corpus_id) FROM passages),
     all_questions AS (SELECT * REPLACE (0 AS corpus_id) FROM questions)
FROM (WITH passages AS (FROM all_passages), questions AS (FROM all_questions), {LEXICAL_CTES} FROM lexical)
"""
