"""Why events that match a rule earn no credit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.asof import KEYS, latest_touch_second, within_lookback
from ..operators.broadcast import shuffled
from ..operators.matching import RuleBook, kind_rule_sets, tag_matches
from ..sources.storage import stored
from . import feeds

LOG_KINDS = {"pageviews": ["PV", "UV"], "site_clicks": ["click"], "order_events": ["CV"]}


def conversion_losses(logs: Mapping[str, DataFrame], touches: DataFrame, rules: DataFrame, days: int = 1) -> DataFrame:
    """Matching events per kind, delivery day, advertiser and outcome.

    ``logs`` are typed logs by name. An outcome is the first that holds: ``bad_time``, ``no_visitor``,
    ``no_click``, ``no_earlier_click``, ``click_too_old`` (by more than ``days`` calendar days) or
    ``credited``. Repeated events count, each once however many rules match or clicks tie.
    """
    book = RuleBook(rules)
    events = None
    for source, log in logs.items():
        tagged = tag_matches(log, kind_rule_sets(book, LOG_KINDS[source]), by_event=source == "site_clicks").select("kind", "dt", *KEYS, "conv_ts")
        events = tagged if events is None else events.unionByName(tagged)
    # Events of one second share their fate, so they are counted before any join.
    events = stored(events.groupBy("kind", "dt", *KEYS, "conv_ts").agg(F.count("*").alias("n")), "matched-seconds")
    clicks = touches.select(*KEYS, "visit_ts").dropna()
    first = clicks.groupBy(*KEYS).agg(F.min("visit_ts").alias("first_ts"))
    seconds = events.select(*KEYS, "conv_ts").dropna().distinct()
    recent = within_lookback(latest_touch_second(seconds, clicks, out="visit_ts", within_days=days), days)
    judged = events.join(shuffled(first), [*KEYS], "left").join(shuffled(recent), [*KEYS, "conv_ts"], "left")
    outcome = (F.when(F.col("conv_ts").isNull(), "bad_time").when(F.col("uid").isNull(), "no_visitor").when(F.col("first_ts").isNull(), "no_click")
               .when(F.col("first_ts") >= F.col("conv_ts"), "no_earlier_click").when(F.col("visit_ts").isNull(), "click_too_old").otherwise("credited"))
    code = F.coalesce(*[F.when(F.col("kind") == kind, short) for kind, short in feeds.KIND_CODES.items()])
    return judged.groupBy(code.alias("kind"), "dt", "adid", outcome.alias("outcome")).agg(F.sum("n").alias("events"))
