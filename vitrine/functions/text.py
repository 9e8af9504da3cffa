"""Whitespace handling, case conversion, line splitting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.arrays import let, find_positions

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character; false for null."""
    return F.coalesce(text.rlike(r"\P{IsWhite_Space}"), F.lit(False))


def lower(text: Column) -> Column:
    """Lowercase ``text`` using Unicode rules. Plain ``F.lower`` depends on the JVM locale for non-ASCII text."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def join_with_space(first: Column, second: Column) -> Column:
    """Concatenate two strings with a space; return null if either is null."""
    return F.concat(first, F.lit(" "), second)


def split_lines(content: Column) -> Column:
    """Split ``content`` on LF, CRLF or CR. A trailing line ending does not add an empty line."""
    normalized = F.replace(
        F.replace(content, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )

    def drop_trailing_empty_line(lines: Column) -> Column:
        return F.slice(
            lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
        )

    return let(F.split(normalized, "\n"), drop_trailing_empty_line)


def terms(text: Column) -> Column:
    """Tokenize ``text`` on Unicode whitespace, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def term_counts(text: Column) -> Column:
    """Return the term frequencies of ``text`` as a sorted array of ``(term, tf)``.

    Run-length encoding each row's sorted terms avoids a shuffle and an aggregation buffer.
    """

    def count_runs(sorted_terms: Column) -> Column:
        def build_term_count(ends: Column, end: Column, run_index: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
            return F.struct(
                F.get(sorted_terms, end).alias("term"), (end - previous_end).alias("tf")
            )

        run_ends = find_positions(
            sorted_terms, lambda term, i: ~term.eqNullSafe(F.get(sorted_terms, i + 1))
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: build_term_count(ends, end, i)
            ),
        )

    return let(F.sort_array(terms(text)), count_runs)
