"""Text helpers for policy documents and questions."""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term: two or more Unicode letters, Unicode digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Outer white space, Unicode-aware.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _OUTER_WS, "")


def token_array(c: Column | str) -> Column:
    """Lower-cased terms of a text, in order, as an array (empty for null text)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """Spark's default English stop-word list (the one StopWordsRemover loads)."""
    text = resources.files("paylake.functions").joinpath("stop_words_en.txt").read_text(encoding="utf-8")
    return tuple(w for w in text.splitlines() if w)
