"""Helpers for parsing and matching slash-separated file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from panewright.functions.columns import ColumnOrName, as_column
from panewright.functions.text import ascii_lower, matches

WILDCARD = re.compile(r"(\*|\?|\[[^]/]+\]|\{[^}/]*\})")


def file_name(path: ColumnOrName) -> Column:
    """Return the last component of ``path``."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the parent directory, or an empty string if ``path`` has no slash."""
    return left(path, length(path) - length(file_name(path)) - 1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    name = file_name(path)
    return when(
        name.contains("."), ascii_lower(substring_index(name, ".", -1))
    ).otherwise("")


def depth(path: ColumnOrName) -> Column:
    """Count the slashes in ``path``."""
    return length(path) - length(replace(path, lit("/")))


def is_in_folder(path: ColumnOrName, folder: str) -> Column:
    """Return true if ``path`` is under ``folder`` at any depth. An empty string denotes the root."""
    return as_column(path).startswith(folder_prefix(folder))


def relative_to(path: ColumnOrName, folder: str) -> Column:
    """Return ``path`` relative to ``folder``, which must contain it."""
    return substr(path, lit(len(folder_prefix(folder)) + 1))


def folder_prefix(folder: str) -> str:
    """Return ``folder`` with exactly one trailing slash, or an empty string for the root."""
    return folder.rstrip("/") + "/" if folder else ""


def unescape(uri: ColumnOrName) -> Column:
    """Decode a percent-encoded URI. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def matches_glob(path: ColumnOrName, pattern: str) -> Column:
    """Return true if ``path`` matches the glob ``pattern``.

    Supports ``*``, ``?``, ``[a-c]``, ``[!a-c]`` and ``{a,b}``. Wildcards never match a slash.
    """
    return matches(path, _glob_to_regex(pattern))


def _glob_to_regex(pattern: str) -> str:
    def translate(wildcard: str) -> str:
        body = wildcard[1:-1]
        if wildcard[0] == "{":
            return f"(?:{'|'.join(map(_glob_to_regex, body.split(',')))})"
        if wildcard[0] == "[":
            is_negated = body[0] in "!^" and len(body) > 1
            char_class = "-".join(map(re.escape, body[is_negated:].split("-")))
            return f"(?!/)[{'^' * is_negated}{char_class}]"
        return "[^/]*" if wildcard == "*" else "[^/]"

    return "".join(
        translate(part) if i % 2 else re.escape(part)
        for i, part in enumerate(WILDCARD.split(pattern))
    )
