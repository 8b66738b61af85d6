"""Loading delivered lines: odd lines, the load report, and loading again.

The lines below are made up for the test; some are cut off or hold surplus fields on purpose.
"""

from clickcredit.plans import delivery

from .helpers import bag

LINES = [
    ("touches", 10, "20240610093000\t10.0.0.1\tua\thttp://r\tu1\t100\ti1\thttp://lp\t(a,b,c)"),
    ("touches", 10, "20240610093000\t10.0.0.1\t\thttp://r\tu1\t100\ti2\thttp://lp\tx\tshoes\tsurplus\t"),
    ("order_events", 10, "20240610094000\t10.0.0.1\thttp://s/o\tu1\ts\t100\to1\tp\tna\"me\t12.50"),
    ("order_events", 11, "2024061009\t10.0.0.1\thttp://s/o\tu1"),
    ("order_events", 11, "20240610094000\t\t\t\t\t\to2\t\t\t1,299.00"),
    ("pageviews", 10, " 20240610094000\t1.1.1.1\tua\thttp://s\tu\ts\t/t.gif\t100"),
    ("pageviews", 10, " 20240610094000\t1.1.1.1\tua\thttp://s\tu\ts\t/t.gif\t100"),
    ("another", 10, "x"),
]


def _lines(spark, rows):
    return spark.createDataFrame([(log, "20240610", hr, line) for log, hr, line in rows], "log string, dt string, hr int, line string")


def test_odd_lines_are_loaded_and_counted(spark, scratch):
    report = {r["log"]: tuple(r)[1:] for r in delivery.load_lines(_lines(spark, LINES), f"{scratch}/logs").collect()}
    assert report == {"touches": (2, 1, 1, 0, 0), "order_events": (3, 1, 6, 1, 1), "pageviews": (2, 0, 0, 2, 0), "site_clicks": (0, 0, 0, 0, 0)}
    logs = delivery.loaded_logs(spark, f"{scratch}/logs")
    first, second = logs["touches"].orderBy("iid").collect()
    assert (first["keyword"], first["ua"], second["keyword"], second["ua"], second["hr"]) == (None, "ua", "shoes", None, 10)
    orders = {r["order_number"]: r for r in logs["order_events"].collect()}
    assert (orders["o1"]["price"], orders["o1"]["product_name"], orders["o2"]["price"], orders[None]["uid"]) == (12.5, 'na"me', None, "u1")
    assert logs["pageviews"].count() == 2 and logs["site_clicks"].count() == 0


def test_loading_again_replaces_only_the_hours_that_came(spark, scratch):
    delivery.load_lines(_lines(spark, LINES), f"{scratch}/logs")
    once = {k: bag(v.collect()) for k, v in delivery.loaded_logs(spark, f"{scratch}/logs").items()}
    delivery.load_lines(_lines(spark, LINES), f"{scratch}/logs")
    assert {k: bag(v.collect()) for k, v in delivery.loaded_logs(spark, f"{scratch}/logs").items()} == once
    delivery.load_lines(_lines(spark, [("order_events", 11, "20240610104000\t\t\t\t\t\to3")]), f"{scratch}/logs")
    logs = delivery.loaded_logs(spark, f"{scratch}/logs")
    assert sorted(r["order_number"] for r in logs["order_events"].collect()) == ["o1", "o3"] and logs["touches"].count() == 2
