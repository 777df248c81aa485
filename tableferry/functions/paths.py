"""SQL expressions for extracting file names and partition values from paths."""

from __future__ import annotations

import re

from tableferry.functions.sql import literal

# Hive's partition folder name for both null and empty-string values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SCHEME_AND_AUTHORITY = r"\A[^/]*+(?://[^/]*+)?+"


def unescape(text: str) -> str:
    """Percent-decode ``text``, preserving plus signs. A malformed escape yields null."""
    return f"if(contains({text}, '%'), try_url_decode(replace({text}, '+', '%2B')), {text})"


def relative_path(url: str, base_path: str) -> str:
    """Return a file URL's decoded path relative to the fully qualified ``base_path``."""
    path = f"regexp_replace({url}, {literal(_SCHEME_AND_AUTHORITY)}, '')"
    return f"substring({unescape(path)}, {len(_strip_scheme_and_authority(base_path)) + 2})"


def is_at_depth(url: str, base_path: str, depth: int) -> str:
    """Check whether a file under the fully qualified ``base_path`` is ``depth`` subfolders deep."""
    segment_count = _strip_scheme_and_authority(base_path).count("/") + depth + 1
    pattern = rf"{_SCHEME_AND_AUTHORITY}(?:/[^/]++){{{segment_count}}}\z"
    return f"{url} RLIKE {literal(pattern)}"


def partition_value(path: str, level: int) -> str:
    """Extract the partition value from the ``key=value`` path segment at ``level`` (1-based)."""
    raw_value = f"regexp_replace(split_part({path}, '/', {level}), '^[^=]*=', '')"
    value = f"coalesce({unescape(raw_value)}, {raw_value})"
    return f"if({raw_value} IN ('', '{NULL_PARTITION}'), NULL, {value})"


def _strip_scheme_and_authority(path: str) -> str:
    return re.sub(_SCHEME_AND_AUTHORITY, "", path).rstrip("/")
