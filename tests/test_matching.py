"""URL patterns on long URLs, and the text that patterns need. All URLs and rules are made up."""

import re

import pytest
from pyspark.sql import functions as F

from clickcredit.functions.rules import needed_text
from clickcredit.operators.matching import filter_matching, kind_rule_sets, tag_matches

from .test_edge_cases import _rule, _rules

LONG = "http://shop.example/" + "path/" * 425


def _events(spark, urls):
    return spark.createDataFrame([("1", u) for u in urls], "adid string, url string")


def test_patterns_that_repeat_a_group_match_long_urls(spark):
    sets = kind_rule_sets(_rules(spark, [_rule("a", "1", r"(.|/)*"), _rule("b", "1", r"http://(\w+[./])+never", convday=3),
                                         _rule("c", "1", r".*/path/path/.*", convday=5)]), ["PV"])
    urls = [LONG, "http://shop.example/", ""]
    assert len(LONG) > 2100
    out = {r["url"]: r["pattern"] for r in tag_matches(_events(spark, urls), sets).collect()}
    assert out == {LONG: r"(.|/)*", "http://shop.example/": r"(.|/)*", "": r"(.|/)*"}
    every = tag_matches(_events(spark, [LONG]), sets, match="all").collect()
    assert {r["pattern"] for r in every} == {r"(.|/)*", r".*/path/path/.*"}
    assert filter_matching(_events(spark, urls), sets).count() == 3


def test_a_pattern_that_cannot_be_evaluated_is_named(spark):
    # Java knows this class, the other matcher does not.
    sets = kind_rule_sets(_rules(spark, [_rule("a", "1", r"(.|\p{javaLowerCase})*")]), ["PV"])
    assert filter_matching(_events(spark, ["short"]), sets).count() == 1
    with pytest.raises(Exception, match="cannot be evaluated"):
        filter_matching(_events(spark, [LONG]), sets).collect()


def test_needed_text_is_in_every_match(spark):
    patterns = {".*/cart.*": "/cart", ".*x.example/search?q=.*": "example/searc", "a+b": "b", "abc*d": "ab", "(a|b)c": "", r"a\.b": "", "": "", ".*": "", "abc": "abc", "a??b*?cd": "cd", "[ab]cd": ""}
    got = {r["url"]: r["n"] for r in spark.createDataFrame([(p,) for p in patterns], "url string").select("url", needed_text().alias("n")).collect()}
    assert got == patterns
    urls = ["http://a/cart?x=1", "wwwx.example/searchq=1", "wwwx.example/searcq=", "aab", "abd", "abcccd", "abc", "cd", "abbcd", "bc", ""]
    assert all(needed in url for pattern, needed in got.items() for url in urls if re.fullmatch(pattern, url))
