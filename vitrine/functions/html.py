"""Rewrite root-relative HTML links to include a reverse proxy's base path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.arrays import let
from vitrine.functions.urls import strip_trailing_slashes

_LINK = r"""(?i)\s(?:href|src|action)\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""


def rebase_links(html: Column, base_path: Column) -> Column:
    """Prepend ``base_path`` to quoted ``href``, ``src`` and ``action`` values that start with a single slash.

    Returns ``struct(html, n_rewritten)``. The rewrite is idempotent and leaves all other text unchanged.
    """

    def rebase(link: Column, base: Column) -> Column:
        return _rebase_quoted(link, F.regexp_instr(link, F.lit("[\"']")), base)

    return let(
        _normalize_base_path(base_path),
        lambda base: _rewrite_matches(html, _LINK, lambda link: rebase(link, base)),
    )


def _normalize_base_path(base_path: Column) -> Column:
    return F.coalesce(strip_trailing_slashes(base_path), F.lit(""))


def _make_rewrite_result(text: Column, n_rewritten: Column) -> Column:
    return F.struct(text.alias("html"), n_rewritten.cast("bigint").alias("n_rewritten"))


def _rebase_quoted(text: Column, quote_pos: Column, base: Column) -> Column:
    """Rebase the value between the opening quote at ``quote_pos`` and the closing quote at the end of ``text``."""

    def rebase(start: Column) -> Column:
        value = F.substring(text, start + 1, F.length(text) - start - 1)
        is_under_base = F.concat(value, F.lit("/")).startswith(
            F.concat(base, F.lit("/"))
        )
        rebased = F.concat(F.left(text, start), base, F.substr(text, start + 1))
        return F.when(
            value.rlike(r"\A/(?!/)") & ~is_under_base,
            _make_rewrite_result(rebased, F.lit(1)),
        ).otherwise(_make_rewrite_result(text, F.lit(0)))

    return let(quote_pos, rebase)


def _rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to each match of ``pattern`` and return the new text with the total rewrite count."""

    def assemble(replacements: Column) -> Column:
        segments = F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda prefix, replacement: F.concat_ws("", prefix, replacement["html"]),
        )
        count = F.aggregate(
            replacements["n_rewritten"],
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        )
        return _make_rewrite_result(F.array_join(segments, ""), count)

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), rewrite), assemble
    )
