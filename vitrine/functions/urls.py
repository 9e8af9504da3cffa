"""Normalize and parse user-entered URLs.

Spark's ``parse_url`` rejects underscores and spaces, which these URLs often contain.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import lower, null_if_empty

_WEB_SCHEME = r"(?i)\Ahttps?://"
_AUTHORITY = r"\A[A-Za-z]+://([^/?#]*)"


def ensure_scheme(url: Column) -> Column:
    """Prepend ``https://`` unless ``url`` has an HTTP(S) scheme; return null if it is empty."""
    return F.when(url.rlike(_WEB_SCHEME), url).when(
        url != "", F.concat(F.lit("https://"), url)
    )


def strip_trailing_slashes(url: Column) -> Column:
    """Remove all trailing slashes from ``url``."""
    return F.rtrim(url, F.lit("/"))


def ensure_trailing_slash(url: Column) -> Column:
    """Return ``url`` with exactly one trailing slash."""
    return F.concat(strip_trailing_slashes(url), F.lit("/"))


def append_path_segment(url: Column, segment: str) -> Column:
    """Append a path segment and a trailing slash to ``url``."""
    return F.concat(ensure_trailing_slash(url), F.lit(f"{segment}/"))


def strip_scheme_and_slashes(url: Column) -> Column:
    """Remove the HTTP(S) scheme and all slashes from ``url``."""
    return F.regexp_replace(url, f"{_WEB_SCHEME}|/", "")


def host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if ``url`` has no scheme or no host."""
    host_and_port = F.substring_index(F.regexp_extract(url, _AUTHORITY, 1), "@", -1)
    return null_if_empty(lower(F.substring_index(host_and_port, ":", 1)))


def extract_parent_domain(url: Column) -> Column:
    """Return the authority, dropping its first label if it has more than two. Case and port are preserved.

    Without a scheme, everything before the query or fragment is treated as the authority.
    """
    authority = F.when(
        url.rlike(_AUTHORITY), F.regexp_extract(url, _AUTHORITY, 1)
    ).otherwise(F.regexp_extract(url, r"\A[^?#]*", 0))
    return F.regexp_replace(authority, r"\A[^.]*+\.(?=[^.]*+\.)", "")


def label_by_suffix(
    host_name: Column, labels: Mapping[str, str], default: str
) -> Column:
    """Return the label of the first suffix matching ``host_name``, or ``default``. A null host returns null."""
    matches = [
        F.when(host_name.endswith(suffix), label) for suffix, label in labels.items()
    ]
    return F.coalesce(*matches, F.when(host_name.isNotNull(), default))
