"""URL filtering with allow/block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path (Ma, Saul, Savage and Voelker,
2009). It needs no domain list and detects keywords even inside concatenated words. Training and scoring run in the
JVM, and pages are only shuffled if the rules table is too large to broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.rows import pack_row, unpack_row
from vitrine.llm.texts import ascii_lower, to_valid_utf8
from vitrine.operators.skew import join_lookup, materialize_for_broadcast

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5
GRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**16
# L2 regularization strength, relative to the log loss summed over all examples.
PENALTY = 1.0

_EXAMPLES_PER_TASK = 50_000
_TOLERANCE = 1e-3
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and any ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and any ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH, 2)


def character_ngrams(host: Column, path: Column) -> Column:
    """Return the n-grams of ``^host$`` and ``^path$``, prefixed with ``h`` and ``p`` so they get separate weights."""

    def extract_ngrams(prefix: str, text: Column, length: int) -> Column:
        # A single regex pass stays linear on very long strings, unlike taking a substring at each position.
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")),
            F.lit(f"(?s)(?=(.{{{length}}}))."),
            1,
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(prefix), ngram))

    return F.concat(
        *(
            extract_ngrams(*part, length)
            for part in (("h", host), ("p", path))
            for length in GRAM_LENGTHS
        )
    )


def fit_url_model(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    n_features: int = N_FEATURES,
    l2_penalty: float = PENALTY,
) -> PipelineModel:
    """Fit a persistable URL classifier on all rows labelled 1/true (block) or 0/false (allow).

    Other labels, including null, are ignored. Rows are not deduplicated, so conflicting labels for a URL offset
    each other. One placeholder example with no n-grams is added per class, so single-class input can still be
    fitted, and empty input yields a model that scores every URL 0.5.
    """
    ngrams = character_ngrams(
        extract_host(F.col(url_col)), extract_path(F.col(url_col))
    )
    ngrams_df = labelled_df.select(
        ngrams.alias("grams"), F.col(label_col).try_cast("double").alias("label")
    )
    placeholders = labelled_df.sparkSession.range(2, numPartitions=1).select(
        F.array(), F.col("id").cast("double")
    )
    examples = ngrams_df.filter(F.col("label").isin(0, 1)).union(placeholders)
    n_examples = examples.count()
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
    )
    classifier = LogisticRegression(
        regParam=l2_penalty / n_examples, standardization=False, tol=_TOLERANCE
    )
    # Each task returns a full gradient per iteration, so use few partitions for small inputs.
    return Pipeline(stages=[hashing_tf, classifier]).fit(
        examples.repartition(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    )


def with_verdict(
    pages: DataFrame,
    rules: DataFrame,
    model: PipelineModel,
    threshold: float = THRESHOLD,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` (0 to 1).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its host and all
    subdomains by path prefix. The longest match wins, and ``rule`` holds its concatenated host and path. Ties go to the
    longer host, then to block. If no rule matches, ``rule`` is null and pages scoring above ``threshold`` are blocked.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. URLs are never truncated.
    All rows and other columns are preserved. Rules without a host are ignored, a null rule path is treated as
    empty, and an invalid verdict raises an error.
    """
    parsed_df = pack_row(
        pages,
        host=evaluate_once(extract_host(F.col(url_col))),
        path=extract_path(F.col(url_col)),
    )
    enriched_df = _with_best_rule(parsed_df, rules).withColumn(
        "grams", character_ngrams(F.col("host"), F.col("path"))
    )
    scored_df = model.transform(enriched_df).withColumn(
        "block_score", vector_to_array(F.col("probability"))[1]
    )
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified_df = scored_df.withColumns(
        {
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", predicted_verdict),
        }
    )
    return unpack_row(classified_df, "host", "path", "rule", "verdict", "block_score")


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    model: PipelineModel,
    threshold: float = THRESHOLD,
    url_col: str = "url",
) -> DataFrame:
    """Return the rows that ``with_verdict`` allows, preserving the input schema."""
    classified_df = with_verdict(
        pack_row(pages, url=F.col(url_col)), rules, model, threshold
    )
    return unpack_row(classified_df.filter(F.col("verdict") == ALLOW))


def _with_best_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching rule as ``best``, with one host-suffix join per distinct domain label count."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    invalid_verdict_error = F.raise_error(
        F.format_string("a rule's verdict is allow or block, not %s", verdict)
    )
    fields = {
        "length": F.length(host) + F.length(path),
        "host_length": F.length(host),
        "verdict": F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
            invalid_verdict_error
        ),
        "rule": F.concat(host, path),
        "path": path,
    }
    rule_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    rules_by_host = materialize_for_broadcast(
        rules.filter(host != "")
        .groupBy(host.alias("suffix"))
        .agg(F.collect_set(rule_struct).alias("rules"))
    )
    n_labels = F.regexp_count("suffix", F.lit(r"\.")) + 1

    matching_rules = F.filter(
        "rules", lambda rule: F.col("path").startswith(rule["path"])
    )
    df = df.withColumn(
        "best", F.lit(None).cast(rules_by_host.schema["rules"].dataType.elementType)
    )
    for (count,) in sorted(rules_by_host.select(n_labels).distinct().collect()):
        keyed_df = df.withColumn("suffix", F.substring_index("host", ".", -count))
        joined_df = join_lookup(
            keyed_df,
            rules_by_host.filter(n_labels == count),
            ["suffix"],
            salt_by=["host", "path"],
            how="left",
        )
        df = joined_df.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        ).drop("suffix", "rules")
    return df
