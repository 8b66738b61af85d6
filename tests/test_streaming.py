"""Streams: late rows correct stored windows, hours recomputed to nothing disappear, batches keep to their log."""

from datetime import datetime

import pytest
from clickcredit.streaming import visits

VISITS = "visit_ts timestamp_ntz, url string, iid string, uid string, conv_ts timestamp_ntz, conversion_id string, adid string, ip string"


def at(day, hour, minute=0):
    return datetime(2024, 5, day, hour, minute)


def test_late_visit_corrects_its_closed_window(spark, scratch):
    def arrive(*rows):
        data = [(at(1, 9), url, None, "u", t, "c", "a", None) for url, t in rows]
        spark.createDataFrame(data, VISITS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(VISITS).parquet(f"{scratch}/landing")
        visits.store_visits(stream, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()

        def read(finished):
            out = visits.read_visits(spark, f"{scratch}/table", stream.schema, finished)
            return sorted((r["window_start"], r["url"], r["conv_ts"]) for r in out.collect())
        return read(False), read(True)

    first, second = (at(1, 10), "x", at(1, 10, 30)), (at(5, 11), "y", at(5, 11))
    # Four days after the window's end it is still open; a second later it closes.
    assert arrive(("x", at(1, 10, 30)), ("y", at(5, 11))) == ([], [first, second])
    closed, every = arrive(("y", at(5, 11, 1)))
    assert (closed, every) == ([first], [first, second])
    closed, every = arrive(("x", at(1, 10, 5)), ("x", at(1, 10, 50)))
    assert (closed, every) == ([(at(1, 10), "x", at(1, 10, 5))], [(at(1, 10), "x", at(1, 10, 5)), second])
