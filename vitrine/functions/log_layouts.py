"""Format and parse log records with a configurable layout and timestamp format.

Layouts and timestamp formats use Python's logging syntax and are compiled to column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.times import format_utc

# Maps supported layout fields to column names.
FIELDS = {
    "asctime": "ts",
    "levelname": "level",
    "name": "app_name",
    "module": "module",
    "funcName": "func",
    "lineno": "lineno",
    "message": "message",
}
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_PLACEHOLDER = re.compile(r"%(?:\((\w+)\)(-?\d*)[sd]|%)")
# The (1-based start, length) of each numeric directive in ``yyyy-MM-dd HH:mm:ss``, then the regex for every directive.
_NUMERIC_DIRECTIVE_SPANS = {
    "Y": (1, 4),
    "y": (3, 2),
    "m": (6, 2),
    "d": (9, 2),
    "H": (12, 2),
    "M": (15, 2),
    "S": (18, 2),
}
_DIRECTIVE_PATTERNS = {
    name: rf"\d{{{width}}}" for name, (_, width) in _NUMERIC_DIRECTIVE_SPANS.items()
}
_DIRECTIVE_PATTERNS |= {
    "b": "|".join(MONTHS),
    "f": r"\d{1,6}",
    "z": r"[+-]\d{4}",
    "%": "%",
}


@dataclass(frozen=True)
class LogLayout:
    """A ``layout`` such as ``%(levelname)-8s %(asctime)s %(message)s``, with times as ``time_format`` says.

    Times are written in UTC, and read as UTC unless they have an offset.
    """

    layout: str
    time_format: str

    def __post_init__(self) -> None:
        unsupported = {name for name, _ in _PLACEHOLDER.findall(self.layout)} - {
            "",
            *FIELDS,
        }
        unsupported |= {
            f"%{name}"
            for name in self._time_pieces[1::2]
            if name not in _DIRECTIVE_PATTERNS
        }
        if unsupported or "%" in _PLACEHOLDER.sub("", self.layout):
            raise ValueError(
                f"cannot use {sorted(unsupported) or self.layout} in a log layout"
            )

    def format(self) -> Column:
        """Format a log record from the columns in ``FIELDS``. Null fields become empty strings."""
        segments, pos = [], 0
        for placeholder in _PLACEHOLDER.finditer(self.layout):
            name, width = placeholder.groups()
            value = (
                self._format_time()
                if name == "asctime"
                else F.col(FIELDS[name]) if name else F.lit("%")
            )
            text = F.coalesce(value.cast("string"), F.lit(""))
            if width:
                padding = F.repeat(
                    F.lit("0" if width.startswith("0") else " "),
                    abs(int(width)) - F.length(text),
                )
                text = (
                    F.concat(text, padding)
                    if width.startswith("-")
                    else F.concat(padding, text)
                )
            segments = [*segments, F.lit(self.layout[pos : placeholder.start()]), text]
            pos = placeholder.end()
        return F.concat(*segments, F.lit(self.layout[pos:]))

    def fits(self, line: Column) -> Column:
        """Check whether ``line`` matches the layout and therefore starts a record."""
        return line.rlike(self._pattern[0])

    def fields(self, line: Column) -> dict[str, Column]:
        """Parse a matching line into typed columns, capturing text fields non-greedily from left to right.

        The timestamp is null if it is invalid or its format lacks a full date.
        """
        pattern, groups = self._pattern
        raw_fields = {
            name: F.regexp_extract(line, pattern, groups.index(name) + 1)
            for name in groups
        }
        parsers = {
            "asctime": self._parse_time,
            "lineno": lambda digits: digits.cast("int"),
        }
        return {
            FIELDS[name]: parsers[name](text) if name in parsers else text
            for name, text in raw_fields.items()
        }

    @property
    def _time_pieces(self) -> list[str]:
        """``time_format`` split into alternating literals and directives."""
        return re.split("%(.?)", self.time_format)

    def _time_pattern(self, group_prefix: str) -> str:
        tokens = enumerate(self._time_pieces)
        return "".join(
            (
                f"{group_prefix}{_DIRECTIVE_PATTERNS[token]})"
                if i % 2
                else re.escape(token)
            )
            for i, token in tokens
        )

    @property
    def _pattern(self) -> tuple[str, list[str]]:
        """The full-line regex and the field name for each capture group."""
        field_patterns = {"asctime": self._time_pattern("(?:"), "lineno": "[0-9]{1,9}"}
        pattern, groups, pos = r"(?s)\A", [], 0
        for placeholder in _PLACEHOLDER.finditer(self.layout):
            name, width = placeholder.groups()
            field = f"({field_patterns.get(name, '.*?')})" if name else "%"
            padded = (
                field
                if not width
                else f"{field} *" if width.startswith("-") else f" *{field}"
            )
            pattern = (
                pattern + re.escape(self.layout[pos : placeholder.start()]) + padded
            )
            pos = placeholder.end()
            groups += [name] * bool(name)
        return pattern + re.escape(self.layout[pos:]) + r"\z", groups

    def _format_time(self) -> Column:
        utc_text = format_utc(F.col("ts"))
        parts = {
            name: utc_text.substr(*span)
            for name, span in _NUMERIC_DIRECTIVE_SPANS.items()
        }
        parts["b"] = F.element_at(F.lit(MONTHS), parts["m"].cast("int"))
        parts["f"] = F.format_string("%06d", F.pmod(F.unix_micros("ts"), F.lit(10**6)))
        parts |= {"z": F.lit("+0000"), "%": F.lit("%")}
        return F.concat(
            *(
                parts[token] if i % 2 else F.lit(token)
                for i, token in enumerate(self._time_pieces)
            )
        )

    def _parse_time(self, text: Column) -> Column:
        group_refs = {
            name: f"${group}" for group, name in enumerate(self._time_pieces[1::2], 1)
        }
        defaults = {
            "Y": f"20{group_refs.get('y', '?')}",
            "m": group_refs.get("b", "?"),
            "d": "?",
            "z": "Z",
        }
        parts = dict.fromkeys("HMSf", "00") | defaults | group_refs
        iso_text = F.regexp_replace(
            text,
            self._time_pattern("("),
            "{Y}-{m}-{d}T{H}:{M}:{S}.{f}{z}".format(**parts),
        )
        for number, month in enumerate(MONTHS, 1) if "b" in group_refs else ():
            iso_text = F.replace(iso_text, F.lit(month), F.lit(str(number)))
        return iso_text.try_cast("timestamp")
