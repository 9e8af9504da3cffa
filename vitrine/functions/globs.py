"""Per-row glob patterns, which ``LIKE`` cannot express because it lacks character classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.arrays import let

# Matches a complete character class, consecutive asterisks, or any single character.
_TOKEN = r"(?s)\[!?+\]?+[^\]]*+\]|\*+|."
_RANGE_OR_MEMBER = r"(?s).-.|."


def glob_to_regex(glob: Column) -> Column:
    """Translate ``glob`` into an equivalent anchored regular expression.

    ``*`` matches any sequence, ``?`` any character, ``[a-c]`` a character class and ``[!a-c]`` its negation.
    A leading ``]`` in a class and an unclosed ``[`` are literals, and a reversed range is empty.
    Each ``*`` starts an atomic group to prevent catastrophic backtracking.
    """

    def translate(token: Column) -> Column:
        return (
            F.when(token.startswith("*"), ")(?>.*?")
            .when(token == "?", ".")
            .when(F.length(token) > 1, _translate_character_class(token))
            .otherwise(_escape_literal(token))
        )

    body = F.array_join(
        F.transform(F.regexp_extract_all(glob, F.lit(_TOKEN), 0), translate), ""
    )
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def _escape_literal(character: Column) -> Column:
    return F.concat(F.lit(r"\x{"), F.hex(F.ascii(character)), F.lit("}"))


def _translate_character_class(token: Column) -> Column:
    def translate_range(item: Column) -> Column:
        first = F.substring(item, 1, 1)
        last = F.substring(item, -1, 1)
        return F.when(
            first <= last,
            F.concat(_escape_literal(first), F.lit("-"), _escape_literal(last)),
        )

    def build_class(ranges: Column) -> Column:
        return F.when(ranges == "", "(?!)").otherwise(
            F.concat(F.lit("["), ranges, F.lit("]"))
        )

    members = F.regexp_extract(token, r"(?s)\A\[!?+(.*)\]\z", 1)
    items = F.regexp_extract_all(members, F.lit(_RANGE_OR_MEMBER), 0)
    lookahead = F.when(token.startswith("[!"), "(?!").otherwise("(?=")
    return F.concat(
        lookahead,
        let(F.array_join(F.transform(items, translate_range), ""), build_class),
        F.lit(")."),
    )
