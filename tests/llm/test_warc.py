"""Archives read back exactly; the index is ordered."""

import hashlib
import random

from tracelens.llm import warc
from tracelens.session import fresh_work_dir

LONG = "<p>" + "long text " * 20
PAYLOADS = [
    None, "", "short", "short", LONG, LONG, LONG + "\r\n", LONG + "\r\n\r\n", "\r\n\r\n" + LONG, LONG + "\r", LONG + "\r\n\r",
    "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 9, "é" * 99, "\r\n\r\n" * 40, "\n" * 200, "x" * 300_000,
]


def _pages(spark, payloads, url="http://www.example.com/a b?c"):
    rows = [(i + 5, f"{url}{i % 4}", html, "clash") for i, html in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string").selectExpr(
        "*", "timestamp_seconds(page_id * 7919 % 100) AS captured"
    )


def test_round_trip(spark):
    path = fresh_work_dir(spark, "warc-test")
    warc.write_archive(_pages(spark, PAYLOADS), path, "captured")
    got = {int(r["record_id"][10:-1]) - 5: r for r in warc.read_archive(spark, path, payloads=True).collect()}
    assert len(got) == len(PAYLOADS)
    for i, html in enumerate(PAYLOADS):
        data = (html or "").encode()
        first = PAYLOADS.index(html)
        revisit = first != i and len(data) >= 100
        assert got[i]["type"] == ("revisit" if revisit else "response")
        assert got[i]["refers_to"] == (f"<urn:page:{first + 5}>" if revisit else None)
        assert (got[i]["digest"], got[i]["payload_bytes"]) == (hashlib.sha256(data).hexdigest(), len(data))
        assert got[i]["payload"] == (None if revisit else data)


def test_dates_are_utc_in_any_session_time_zone(spark):
    path, zone = fresh_work_dir(spark, "warc-test"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        pages = spark.sql("SELECT 1L AS page_id, 'a.org' AS url, 'x' AS html, timestamp_seconds(3600) AS captured")
        warc.write_archive(pages, path, "captured")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert warc.read_archive(spark, path).first()["date"] == "1970-01-01T01:00:00Z"


def test_odd_pages_and_empty_table(spark):
    df = spark.createDataFrame([(None, None, None, None), (1, "a\r\nb: c", "x", None), (1, "a\r\nb: c", "x", None)], "page_id long, url string, html string, captured timestamp")
    path = fresh_work_dir(spark, "warc-test")
    warc.write_archive(df, path, "captured")
    assert warc.capture_history(warc.read_archive(spark, path)).count() == 3
    empty = fresh_work_dir(spark, "warc-test")
    warc.write_archive(df.limit(0), empty, "captured")
    assert warc.capture_history(warc.read_archive(spark, empty)).count() == 0


def test_history_is_in_global_order(spark):
    path = fresh_work_dir(spark, "warc-test")
    warc.write_archive(_pages(spark, [f"page {i}" for i in range(500)]).repartition(7), path, "captured")
    rows = warc.capture_history(warc.read_archive(spark, path), ranges=5).orderBy("position").collect()
    keys = [(r["url_key"], r["date"], r["record_id"]) for r in rows]
    assert len(keys) == 500 and keys == sorted(keys)
    assert len({r["position"] >> 40 for r in rows}) == 5


def test_loser_tree_merges_any_number_of_runs():
    random_ = random.Random(1)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((random_.randrange(50),) for _ in range(random_.randrange(20))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_url_keys(spark):
    urls = ["http://www.Example.com:8080/A?b=1#c", "https://user@a.b.org", None, "ftp://x.y/z"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select(warc.url_key("url").alias("k"))
    assert [r["k"] for r in df.collect()] == ["com,example)/a?b=1", "org,b,a)/", ")/", "y,x)/z"]
