"""Clean relay client log lines and extract the client's status from them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases and patterns in the relay client's output.
SSH_BANNER = "frp (via SSH)"
ADDRESS_LABEL = "RemoteAddress"
SOURCE_LOCATION = r"\[[^\[]*\.go:[0-9]+\]"
STARTED_PHRASES = ("start proxy success", "start visitor success", ADDRESS_LABEL)
NAME_CONFLICT_PHRASES = ("start error: proxy", "already exists")
VISITOR_ERROR_PHRASE = "start new visitor connection error"

NAME_CONFLICT = "name_conflict"
VISITOR_ERROR = "visitor_error"
FAILURES = (NAME_CONFLICT, VISITOR_ERROR)


def clean_native(line: Column) -> Column:
    """Mask source locations in a stripped line of native client output."""
    return F.regexp_replace(line, SOURCE_LOCATION, "[client]")


def is_ssh_noise(line: Column) -> Column:
    """Return whether a stripped line of SSH output is empty or a banner."""
    return (line == "") | line.contains(SSH_BANNER)


def clean_ssh(line: Column, url: Column) -> Column:
    """Replace the relay's address with the app's public URL in a stripped line of SSH output."""
    public_url_line = F.concat(
        F.lit(f"{ADDRESS_LABEL}: "), F.coalesce(url, F.lit("unknown"))
    )
    return F.when(line.startswith(ADDRESS_LABEL), public_url_line).otherwise(line)


def is_started(line: Column) -> Column:
    """Return whether the line reports a successful start."""
    return reduce(or_, (line.contains(phrase) for phrase in STARTED_PHRASES))


def classify_failure(line: Column) -> Column:
    """Classify a line as ``name_conflict``, ``visitor_error`` or null. Either failure is fatal to the run."""
    first_phrase, second_phrase = NAME_CONFLICT_PHRASES
    remainder = F.substr(line, F.instr(line, first_phrase) + len(first_phrase))
    is_conflict = line.contains(first_phrase) & remainder.contains(second_phrase)
    return F.when(is_conflict, NAME_CONFLICT).when(
        line.contains(VISITOR_ERROR_PHRASE), VISITOR_ERROR
    )


def may_contain_status(raw_line: Column) -> Column:
    """Return whether a raw line may report a start or failure. Safe as a prefilter: cleaning adds no status phrase."""
    return is_started(raw_line) | classify_failure(raw_line).isNotNull()
