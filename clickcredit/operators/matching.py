"""URL rule matching: which of an advertiser's patterns an event's URL matches.

Each advertiser's patterns are gathered into one ordered list (a few dozen at
most) and joined to the events by advertiser (and event id for site clicks)
with a size-checked broadcast, so the event side never shuffles. Every URL is
tested once per candidate pattern with Java whole-text regex semantics, if it
holds the text that the pattern needs; the first pattern in priority order
wins. No match is lost to Java's stack: see ``functions.looping``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.looping import REPEATED_GROUP, SAFE_CHARACTERS, matched_looping
from ..functions.rules import java_full_match, needed_text
from .broadcast import checked_broadcast
from .rules import prioritise_patterns, rule_sets, usable_rules, with_kind


class RuleBook:
    """The usable rules of one snapshot, prepared once for matching and attachment.

    A run matches several logs and kinds against the same rules; preparing
    the valid, active rules (with kind and event id), their ordered pattern
    lists and the attachment lookup once keeps the plan small.
    """

    def __init__(self, rules: DataFrame):
        self.rules = with_kind(usable_rules(rules))
        # Few rule sets repeat a group; only those pay for the second matcher.
        self.loops = not rules.filter(F.col("url").rlike(REPEATED_GROUP)).isEmpty()
        self._sets: dict[tuple[str, ...], DataFrame] = {}
        self._lookup: DataFrame | None = None

    def sets(self, kinds: Sequence[str]) -> DataFrame:
        """Ordered pattern lists per (kind, advertiser_id, eventid) of the given kinds.

        If any pattern repeats a group, ``loops`` says which lists hold such.
        """
        key = tuple(kinds)
        if key not in self._sets:
            patterns = (self.rules.filter(F.col("kind").isin(list(kinds)))
                        .select("kind", "url", "advertiser_id", "eventid", "convday").distinct())
            sets = rule_sets(prioritise_patterns(patterns))
            self._sets[key] = sets.withColumn("loops", F.exists("patterns", lambda p: p["url"].rlike(REPEATED_GROUP))) if self.loops else sets
        return self._sets[key]

    def lookup(self) -> DataFrame:
        """Rule columns keyed for the join from a winning pattern, broadcast when small."""
        if self._lookup is None:
            r = self.rules.select(F.col("kind").alias("_rkind"), F.col("advertiser_id").alias("_radv"),
                                  F.col("eventid").alias("_revent"), F.col("url").alias("_rurl"),
                                  "conversion_id", "conversion_name", "convday",
                                  F.col("original_url").alias("rule_url"))
            self._lookup = checked_broadcast(r)
        return self._lookup


def _book(rules: DataFrame | RuleBook) -> RuleBook:
    return rules if isinstance(rules, RuleBook) else RuleBook(rules)


def kind_rule_sets(rules: DataFrame | RuleBook, kinds: Sequence[str]) -> DataFrame:
    """Ordered pattern lists of the usable rules of the given kinds.

    ``kinds`` are 'PV', 'UV', 'CV', 'UI' or 'click'.
    """
    return _book(rules).sets(kinds)


def _join_sets(events: DataFrame, sets: DataFrame, by_event: bool) -> DataFrame:
    prepared = F.transform("patterns", lambda p: F.struct(p["url"].alias("url"), needed_text(p["url"]).alias("needed")))
    s = checked_broadcast(sets.withColumnRenamed("eventid", "_rule_eventid")
                          .withColumnRenamed("kind", "_kind").withColumnRenamed("loops", "_rule_loops").withColumn("patterns", prepared))
    cond = events["adid"] == s["advertiser_id"]
    if by_event:
        cond = cond & (events["eventid"] == s["_rule_eventid"])
    return events.filter(F.col("url").isNotNull()).join(s, cond, "inner")


def _matches(p: Column) -> Column:
    """Whether a pattern matches the row's URL; a valid pattern that gives no answer stops the job."""
    failed = F.raise_error(F.concat(F.lit("cannot evaluate the pattern "), p["url"])).cast("boolean")
    return F.contains(F.col("url"), p["needed"]) & F.coalesce(java_full_match(p["url"], F.col("url")), failed)


def _with_hits(joined: DataFrame) -> DataFrame:
    """Adds ``_hits``, the row's patterns that match its URL, in priority order."""
    hits = F.filter("patterns", _matches)
    if "_rule_loops" not in joined.columns:
        return joined.withColumn("_hits", hits)
    long = F.col("_rule_loops") & (F.length("url") > SAFE_CHARACTERS)
    looping = F.transform("patterns", lambda p: F.when(p["url"].rlike(REPEATED_GROUP), p["url"]))
    looked = joined.filter(long).withColumn("_loops", matched_looping("url", looping))
    either = F.zip_with("patterns", "_loops", lambda p, matched: F.when(F.when(matched.isNotNull(), matched).otherwise(_matches(p)), p))
    looked = looked.withColumn("_hits", F.filter(either, lambda p: p.isNotNull())).drop("_loops")
    return joined.filter(~long).withColumn("_hits", hits).unionByName(looked)


def filter_matching(events: DataFrame, sets: DataFrame, by_event: bool = False) -> DataFrame:
    """Events whose URL matches at least one pattern of their advertiser, once each.

    With ``by_event`` (site clicks) the event's eventid must also equal the
    rule's event id. ``sets`` must hold a single kind.
    """
    joined = _join_sets(events, sets, by_event)
    return _with_hits(joined).filter(F.size("_hits") > 0).select(*events.columns)


def tag_matches(events: DataFrame, sets: DataFrame, match: str = "first",
                by_event: bool = False) -> DataFrame:
    """Events with the pattern they matched, per rule kind in ``sets``.

    ``match='first'`` keeps the winning pattern (smallest convday, then most
    bytes, then text); ``'all'`` keeps every distinct matching pattern. Adds
    ``kind`` and ``pattern``; events that match nothing are dropped. Several
    kinds in ``sets`` are matched in the same pass over the events.
    """
    joined = _with_hits(_join_sets(events, sets, by_event))
    hits = F.col("_hits")
    cols = [*events.columns, F.col("_kind").alias("kind")]
    if match == "first":
        winner = F.get(hits, 0)["url"]
        return (joined.select(*cols, winner.alias("pattern"))
                .filter(F.col("pattern").isNotNull()))
    if match == "all":
        every = F.array_distinct(F.transform(hits, lambda p: p["url"]))
        return joined.select(*cols, F.explode(every).alias("pattern"))
    raise ValueError(f"match must be 'first' or 'all', not {match!r}")


def attach_rules(tagged: DataFrame, rules: DataFrame | RuleBook, rule_scope: str = "advertiser",
                 by_event: bool = False) -> DataFrame:
    """One row per tagged event and active rule of its kind that carries its pattern.

    ``rule_scope='advertiser'`` (default) requires the rule's advertiser (and,
    for clicks, event id) to be the event's, so a pattern shared by many
    advertisers credits only the event's own conversion ids. ``'pattern'``
    joins on the pattern text alone and fans out to every advertiser holding
    it. Adds conversion_id, conversion_name, convday and rule_url.
    """
    r = _book(rules).lookup()
    cond = (tagged["kind"] == r["_rkind"]) & (tagged["pattern"] == r["_rurl"])
    if rule_scope == "advertiser":
        cond = cond & (tagged["adid"] == r["_radv"])
        if by_event:
            cond = cond & (tagged["eventid"] == r["_revent"])
    elif rule_scope != "pattern":
        raise ValueError(f"rule_scope must be 'advertiser' or 'pattern', not {rule_scope!r}")
    return tagged.join(r, cond, "inner").drop("_rkind", "_radv", "_revent", "_rurl")
