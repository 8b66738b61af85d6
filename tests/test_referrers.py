"""Referrer enrichment against a plain-Python reading of each referrer."""

import os
import re

import pytest

from clickcredit.plans import jobs

SEARCH = ("wd", "query", "kw", "q")


def _decode(raw):
    if raw is None:
        return None
    if re.search(r"%u", raw):
        return None
    out = bytearray()
    i = 0
    s = raw.replace("+", " ")
    while i < len(s):
        ch = s[i]
        if ch == "%":
            pair = s[i + 1:i + 3]
            if not re.fullmatch(r"[0-9A-Fa-f]{2}", pair):
                return None
            out.append(int(pair, 16))
            i += 3
        else:
            out.extend(ch.encode("utf-8"))
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _expected(ref):
    if ref is None:
        return None, None, None
    m = re.match(r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#:]*)", ref)
    host = m.group(1).lower() if m and m.group(1) else None
    term = None
    q = re.search(r"\?([^#]*)", ref)
    if q:
        params = q.group(1).split("&")
        for name in SEARCH:
            hit = [p for p in params if p.startswith(name + "=")]
            if hit:
                term = _decode(hit[0][len(name) + 1:])
                break
    terms = None if term is None else [t for t in re.split(r"[ \t\n\x0b\f\r]+", term) if t]
    return host, term, terms


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_referrer_enrichment_matches_python(spark, data_root, folder):
    rows = jobs.referrer_enrichment(spark, os.path.join(data_root, folder)).collect()
    assert rows
    for r in rows:
        assert (r.ref_host, r.ref_term, r.terms) == _expected(r.ref), r.ref


def test_single_referrers(spark):
    from clickcredit.functions.urls import ref_host, ref_term
    cases = [("http://h/p#f?wd=shoes", "h", None), ("http://h/?wd=a%+1", "h", None), ("http://h/?wd=%EF%BF%BD", "h", "�"),
             ("http://h/?wd=%EF%BF%BD%FF", "h", None), ("http://[FD00::1]:80/?q=a+b", "[fd00::1]", "a b"), ("http://h/?wd=%u4e2d", "h", None)]
    rows = spark.createDataFrame([(c[0],) for c in cases], "ref string").select("ref", ref_host(), ref_term()).collect()
    assert [tuple(r) for r in rows] == cases
