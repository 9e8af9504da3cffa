"""Parse and format log records with the layout ``[time] [LEVEL] {module.py:function:line} - message``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.arrays import let, find_positions
from vitrine.functions.text import split_lines
from vitrine.functions.times import format_instant, parse_instant

# Standard Python logging levels. Unknown levels are treated as INFO.
SEVERITIES = {"DEBUG": 10, "INFO": 20, "WARNING": 30, "ERROR": 40, "CRITICAL": 50}

_HEADER = r"\A\[[^\]\n]*+\] \[[^\]\n]*+\] \{[^:\n]*\.py:[^:\n]*+:[0-9]{1,9}\} - "
# The delimiter after each header field. The pattern above guarantees that no field contains its own delimiter.
_FIELD_DELIMITERS = {
    "time": "] [",
    "level": "] {",
    "module": ".py:",
    "func": ":",
    "lineno": "} - ",
}


def has_header(text: Column) -> Column:
    """Return whether ``text`` starts with a log header."""
    return text.rlike(_HEADER)


def split_records(
    content: Column, is_header: Callable[[Column], Column] = has_header
) -> Column:
    """Split file content into an array of ``(line_no, text)`` records.

    A record is a header line and the lines that follow it up to the next header. Lines before the
    first header form a separate record.
    """

    def group_lines(lines: Column) -> Column:
        def build_record(starts: Column, start: Column, record_index: Column) -> Column:
            end = F.coalesce(F.get(starts, record_index + 1), F.size(lines))
            text = F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: lines[i]), "\n"
            )
            return F.struct(
                (start + 1).cast("bigint").alias("line_no"), text.alias("text")
            )

        record_starts = find_positions(
            lines, lambda line, i: (i == 0) | is_header(line)
        )
        return let(
            record_starts,
            lambda starts: F.transform(
                starts, lambda start, i: build_record(starts, start, i)
            ),
        )

    return let(split_lines(content), group_lines)


def parse_record_fields(text: Column) -> dict[str, Column]:
    """Parse a record with a header into ``ts``, ``level``, ``module``, ``func``, ``lineno`` and ``message``."""
    fields, remainder = {}, F.substr(text, F.lit(2))
    for name, delimiter in _FIELD_DELIMITERS.items():
        fields[name] = F.substring_index(remainder, delimiter, 1)
        remainder = F.substr(remainder, F.instr(remainder, delimiter) + len(delimiter))
    time = fields.pop("time")
    return {
        "ts": parse_instant(time),
        **fields,
        "lineno": fields["lineno"].cast("int"),
        "message": remainder,
    }


def format_record(ts: Column, message: Column, level: str, location: str) -> Column:
    """Format a log record. ``location`` has the form ``module.py:function:line``."""
    return F.concat(
        F.lit("["), format_instant(ts), F.lit(f"] [{level}] {{{location}}} - "), message
    )


def severity(level: Column) -> Column:
    """Return the numeric severity of a level name, defaulting to INFO."""
    severity_map = F.map_from_arrays(
        F.lit(list(SEVERITIES)), F.lit(list(SEVERITIES.values()))
    )
    return F.coalesce(severity_map[level], F.lit(SEVERITIES["INFO"]))


def is_error(level: Column) -> Column:
    """Return whether the level is ERROR or higher."""
    return severity(level) >= SEVERITIES["ERROR"]
