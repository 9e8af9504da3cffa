"""Build and validate names for use in hostnames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import lower

# The relay requires authentication for addresses that start with this prefix.
PRIVATE_PREFIX = "private-"


def email_slug(email: Column) -> Column:
    """Slugify the part of ``email`` before the first ``@``, preserving case."""
    return _slugify(F.substring_index(email, "@", 1))


def login_slug(login: Column) -> Column:
    """Convert the full login to a lowercase slug."""
    return _slugify(lower(login))


def name_validation_error(name: Column, is_private: Column) -> Column:
    """Return the error code for ``name``, or null if it is valid. Only the relay may add the private prefix."""
    prefix_error = F.when(is_private, "already_private").otherwise("needs_private_mode")
    return F.when(name.rlike(r"[^\p{L}\p{N}_-]"), "bad_characters").when(
        name.startswith(PRIVATE_PREFIX), prefix_error
    )


def resolve_app_name(name: Column, is_private: Column) -> Column:
    """Return the name an accepted app is served under, adding the prefix for private apps."""
    return F.when(is_private, F.concat(F.lit(PRIVATE_PREFIX), name)).otherwise(name)


def _slugify(text: Column) -> Column:
    return F.regexp_replace(
        F.replace(text, F.lit("."), F.lit("-")), r"[^\p{L}\p{N}-]", ""
    )
