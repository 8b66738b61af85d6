"""Round trips of the log scans and the feed, export and table sinks in fresh folders.

All rows below are made up for the tests; one value holds a tab on purpose.
"""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from clickcredit.sources import logs, sinks


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_tsv_scan_pads_short_rows_and_keeps_bad_values(spark, scratch):
    root = os.path.join(scratch, "touches")
    _write(f"{root}/dt=20240515/hr=10/part-0",
           ["20240515093000\t10.0.0.1\tua\thttp://r\tu1\t100\ti1\thttp://lp\t(a,b,c)",
            "20240515093100\t10.0.0.2\tua\thttp://r\tu2\t100\ti2\thttp://lp\t\tshoes",
            "2024-05-15\t\t\t\t\t\t\t\t\t"])
    typed = logs.read_touches(spark, f"{root}/dt=20240515/hr=10", base_path=root).orderBy("iid").collect()
    assert len(typed) == 3
    assert typed[0].iid == "" and typed[0].visit_ts is None and typed[0].ip == ""
    assert typed[1].keyword is None and typed[1].location == "(a,b,c)"
    assert typed[2].keyword == "shoes" and typed[2].location == ""
    assert {(r.dt, r.hr) for r in typed} == {("20240515", 10)}


def test_bad_price_is_null_and_row_kept(spark, scratch):
    root = os.path.join(scratch, "orders")
    prices = ["12.50", "abc", "", "1,299.00", "-5", "NaN", "12.5.1", "¥128", "1e3"]
    _write(f"{root}/dt=20240515/hr=10/part-0",
           [f"20240515093000\t10.0.0.1\thttp://s/o\tu\ts\t100\to{i}\tp\tname\t{p}" for i, p in enumerate(prices)])
    rows = {r.order_number: r.price for r in logs.read_orders(spark, root, base_path=root).collect()}
    got = [rows[f"o{i}"] for i in range(len(prices))]
    assert got[0] == 12.5 and got[1] is None and got[2] is None and got[3] is None and got[4] == -5.0
    assert got[5] != got[5] and got[6] is None and got[7] is None and got[8] == 1000.0


def test_missing_folders_read_as_empty(spark, scratch):
    root = os.path.join(scratch, "pv")
    _write(f"{root}/dt=20240515/hr=10/part-0", ["20240515093000\t1.1.1.1\tua\thttp://s\tu\ts\t/t.gif\t100"])
    found = logs.read_or_empty(spark, "pageviews", logs.folder_paths(root, [("20240515", 10), ("20240720", 3)]),
                               base_path=root)
    assert found.count() == 1
    empty = logs.read_or_empty(spark, "pageviews", logs.folder_paths(root, [("20240720", 3)]), base_path=root)
    assert empty.count() == 0 and empty.schema == found.schema


def test_feed_tsv_round_trip(spark, scratch):
    df = spark.createDataFrame([("a\tb", None, "c\nd"), ("x", "y", "z")], "c1 string, c2 string, c3 string")
    out = os.path.join(scratch, "feed")
    sinks.write_feed_tsv(df, out, os.path.join(scratch, "staging"))
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["a b\t\tc d", "x\ty\tz"]
    staging = os.path.join(scratch, "staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_export_files_and_manifest(spark, scratch):
    lines = spark.createDataFrame([("d/pv_1_10.gz", "l1"), ("d/pv_1_10.gz", "l2"), ("d/cv_1_10.gz", "l3")],
                                  "file string, line string")
    root = os.path.join(scratch, "export")
    sinks.export_files(lines, root, os.path.join(scratch, "staging"), expected=["d/pv_1_10.gz", "d/uv_1_10.gz"])
    with gzip.open(f"{root}/d/pv_1_10.gz", "rt") as f:
        assert sorted(f.read().split()) == ["l1", "l2"]
    with gzip.open(f"{root}/d/uv_1_10.gz", "rt") as f:
        assert f.read() == ""
    manifest = {r.file: (r.bytes, r.md5) for r in sinks.export_manifest(spark, root).collect()}
    assert set(manifest) == {"d/pv_1_10.gz", "d/uv_1_10.gz", "d/cv_1_10.gz"}
    for name, (size, digest) in manifest.items():
        data = open(f"{root}/{name}", "rb").read()
        assert size == len(data) and digest == hashlib.md5(data).hexdigest()
    back = sorted((r.file, r.line) for r in sinks.read_exported(spark, root).collect())
    assert back == [("d/cv_1_10.gz", "l3"), ("d/pv_1_10.gz", "l1"), ("d/pv_1_10.gz", "l2")]
    sinks.export_files(lines.filter(F.col("line") == "l3"), root, os.path.join(scratch, "staging2"),
                       expected=["d/pv_1_10.gz"])
    with gzip.open(f"{root}/d/pv_1_10.gz", "rt") as f:
        assert f.read() == ""


def test_md5_files_beside_exports(spark, scratch):
    lines = spark.createDataFrame([("cv/20240515/0.gz", "l1")], "file string, line string")
    root = os.path.join(scratch, "by-adv")
    sinks.export_files(lines, root, os.path.join(scratch, "staging"))
    sinks.write_md5_files(spark, root).count()
    data = open(f"{root}/cv/20240515/0.gz", "rb").read()
    assert open(f"{root}/cv/20240515/0.gz.md5").read() == hashlib.md5(data).hexdigest()


def test_replace_partitions_is_idempotent_and_clears_empty_hours(spark, scratch):
    table = os.path.join(scratch, "t")
    a = spark.createDataFrame([("20240515", 10, "x"), ("20240515", 11, "y"), ("20240516", 1, "z")],
                              "dt string, hr int, v string")
    sinks.replace_partitions(a, table, ["dt", "hr"], [("20240515", 10), ("20240515", 11), ("20240516", 1)])
    b = spark.createDataFrame([("20240515", 10, "x2")], "dt string, hr int, v string")
    for _ in range(2):
        stored = sinks.replace_partitions(b, table, ["dt", "hr"], [("20240515", 10), ("20240515", 11)])
        got = sorted((r.dt, r.hr, r.v) for r in stored.collect())
        assert got == [("20240515", 10, "x2"), ("20240516", 1, "z")]


def test_rule_and_geo_dumps_read_by_position(spark, scratch):
    from clickcredit.sources import lookups
    rules_path = os.path.join(scratch, "rules.tsv")
    _write(rules_path, ["1\t100\tname\t\t.*/a\tPV\t7\t\t1\t\t\tx\thttp://a\t0",
                        "2\t100\tname"])
    rows = {r.conversion_id: r for r in lookups.read_rules(spark, rules_path).collect()}
    assert rows["1"].convday == 7 and rows["1"].level is None and rows["1"].description == ""
    assert rows["2"].url is None
    geo_path = os.path.join(scratch, "geo.tsv")
    _write(geo_path, ["C\tP\tY\t1\t2\t3", "C\tP\tY\t1\t2\t3", "C\t\tZ\t1\t\t4"])
    assert lookups.read_geo(spark, geo_path).count() == 3


def test_replace_partitions_leaves_partitions_nobody_asked_for(spark, scratch):
    table = os.path.join(scratch, "t")
    first = spark.createDataFrame([("20240515", 10, "x"), ("20240515", 11, "y")], "dt string, hr int, v string")
    sinks.replace_partitions(first, table, ["dt", "hr"], [("20240515", 10), ("20240515", 11)])
    late = spark.createDataFrame([("20240515", 10, "x2"), ("20240515", 11, "late")], "dt string, hr int, v string")
    stored = sinks.replace_partitions(late, table, ["dt", "hr"], [("20240515", 10)])
    assert sorted((r.hr, r.v) for r in stored.collect()) == [(10, "x2"), (11, "y")]


def test_failed_feed_leaves_the_earlier_one(spark, scratch):
    out, staging = os.path.join(scratch, "feed"), os.path.join(scratch, "staging")
    read = lambda: sorted(r.value for r in spark.read.text(out).collect())
    sinks.write_feed_tsv(spark.createDataFrame([("old", 1.0)], "a string, price double"), out, staging)
    bad = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("string").alias("a"))
    try:
        sinks.write_feed_tsv(bad, out, staging)
    except Exception as error:
        assert "made to fail" in str(error)
    else:
        raise AssertionError("the write should fail")
    assert read() == ["old\t1.0"]
    new = spark.createDataFrame([("1E5", 12345678.0), ("b", 0.0005), ("c", 12.5)], "a string, price double")
    sinks.write_feed_tsv(new, out, staging)
    assert read() == ["1E5\t12345678.0", "b\t0.0005", "c\t12.5"]


def test_refreshed_rule_that_changed_its_kind_is_there_once(spark):
    from clickcredit.operators.rules import RULE_COLUMNS, refresh_snapshot
    from clickcredit.sources import schemas
    from pyspark.sql import types as T

    def rules(*rows):
        fields = T.StructType([T.StructField(c, T.StringType()) for c in RULE_COLUMNS])
        return spark.createDataFrame([tuple({"conversion_id": i, "calcindex": k, "status": "1"}.get(c) for c in RULE_COLUMNS) for i, k in rows], fields)

    previous = rules(("1", "UV"), ("2", "UV"), ("3", "PV"), ("4", "PV"))
    fresh = rules(("1", "PV"), ("3", "PV"), ("4", "PV"))
    got = sorted((r.conversion_id, r.calcindex) for r in refresh_snapshot(fresh, previous, "s").collect())
    assert got == [("1", "PV"), ("2", "UV"), ("3", "PV"), ("4", "PV")]
