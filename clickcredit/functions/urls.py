"""Referrer parsing for ad clicks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that carry a search term, in the order they are tried.
SEARCH_PARAMS = ("wd", "query", "kw", "q")

HOST_RE = r"^(?i:https?)://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"


def ref_host(ref: str | Column = "ref") -> Column:
    """Lower-cased host of an absolute http(s) URL, else null."""
    r = F.col(ref) if isinstance(ref, str) else ref
    host = F.regexp_extract(r, HOST_RE, 1)
    return F.when(r.rlike(HOST_RE) & (host != ""), F.lower(host))


def _param(r: Column, name: str) -> Column:
    query = F.regexp_extract(r, r"^[^?#]*\?([^#]*)", 1)
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(query.rlike(rf"(?:^|&){name}="), F.regexp_extract(query, pattern, 1))


def decode_component(raw: Column) -> Column:
    """'+' as space and %XX as UTF-8; null for bad escapes, %uXXXX or invalid UTF-8."""
    decoded = F.try_url_decode(raw)
    # Invalid bytes decode to U+FFFD too, so there are more of them than the text names itself.
    named = F.regexp_count(raw, F.lit("\ufffd|(?i:%EF%BF%BD)"))
    good_utf8 = F.regexp_count(decoded, F.lit("\ufffd")) == named
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})") & good_utf8, decoded)


def ref_term(ref: str | Column = "ref") -> Column:
    """Decoded value of the first search parameter present among wd, query, kw, q."""
    r = F.col(ref) if isinstance(ref, str) else ref
    raw = F.coalesce(*[_param(r, name) for name in SEARCH_PARAMS])
    return decode_component(raw)


def split_terms(term: str | Column) -> Column:
    """Pieces of a term between runs of white space, empty pieces dropped."""
    t = F.col(term) if isinstance(term, str) else term
    return F.when(t.isNotNull(), F.filter(F.split(t, r"\s+"), lambda x: x != ""))
