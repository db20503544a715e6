"""Web archives: WARC files with deduplicated payloads, and a capture index merged from sorted runs.

``write_archive`` writes one record per page; ``read_archive`` reads records
back; ``capture_history`` orders all captures by URL key and time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.sampling import bounded_sample
from tracelens.session import settle

SEPARATOR = "\r\n\r\n"
_BLANK = SEPARATOR.encode()
_RECORD = "record_id string, type string, url string, date string, refers_to string, digest string, payload_bytes long"


def url_key(url: Column) -> Column:
    """Sortable key of a URL: host labels reversed, then path and query; ``com,example)/path?q``. NULL gives ``)/``."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/?#]*", 0), r"^(.*@)?(www\d*\.)?|:\d+$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?#]*([^#]*)", 1), r"^/?", "/")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _one_line(value: Column) -> Column:
    """Header values hold no line breaks; percent-encode them."""
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str, captured: str, least_bytes: int = 100, broadcast_rows: int = 50_000) -> None:
    """Write ``(page_id, url, html)`` as gzip-compressed WARC 1.1 files in the new folder ``path``.

    The payload is the html in UTF-8 (NULL: empty). Of records with equal
    payloads of at least ``least_bytes``, the one with the smallest page_id is
    a ``response`` and the others are ``revisit`` records that refer to it and
    hold no payload; smaller payloads are always written. ``captured`` names a
    timestamp column of ``pages``; NULL times count as the start of 1970.
    Each page row must have its own page_id; a repeated row with the id of the
    response becomes another response.

    Files are written and committed by Spark, so any storage that Spark
    reaches will do, and a lost executor repeats only its own files. Only
    digests are grouped to find equal payloads; the page texts stay where they
    were read unless many repeat.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    time = F.coalesce(F.to_timestamp(captured), F.timestamp_seconds(F.lit(0)))
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    repeated = (
        records.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    repeated = settle(repeated)
    # About 100 bytes a row: small sets go to every task, larger ones are joined by a shuffle.
    if repeated.limit(broadcast_rows + 1).count() <= broadcast_rows:
        repeated = F.broadcast(repeated)
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string"))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    # A record ends with two line breaks, which the text writer adds as its line separator.
    (
        records.join(repeated, "digest", "left")
        .select(F.concat(header, F.lit(SEPARATOR), body).alias("value"))
        .write.option("compression", "gzip")
        .option("lineSep", SEPARATOR)
        .text(path)
    )


class RecordReader:
    """Cuts a byte stream into WARC records; holds one record at a time."""

    def __init__(self):
        self._parts: list[bytes] = []
        self._missing = 0
        self._overlap = 0
        self._header: dict[str, str] | None = None

    def feed(self, part: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        """Take the bytes up to the next blank line (which ``part`` leaves out); yield a record that is complete.

        A payload may hold blank lines itself, so its length in the header
        decides where it ends.
        """
        part, self._overlap = part[self._overlap :], 0
        if self._header is None:
            if part:
                self._header = dict(line.split(": ", 1) for line in part.decode("utf-8").split("\r\n")[1:])
                self._missing = int(self._header["Content-Length"])
            return
        self._parts.append(part)
        self._missing -= len(part)
        if self._missing >= len(_BLANK):
            self._missing -= len(_BLANK)
            return
        # A payload that ends in a line break shares it with the blank line; the next part then starts with the rest.
        self._overlap = self._missing
        yield self._header, _BLANK.join(self._parts) + _BLANK[: self._missing]
        self._header, self._parts = None, []


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Records of the archive files in ``path``: ``record_id, type, url, date, refers_to, digest, payload_bytes``.

    Digest and length of a response are computed from the payload as read; a
    revisit carries those of the payload it stands for. ``payloads=True`` adds
    the ``payload`` as binary (NULL for revisits). A compressed file is read
    as one stream, so memory is bounded by the longest record.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = RecordReader()
        for batch in batches:
            rows = []
            for part in batch["value"]:
                for header, payload in reader.feed(part):
                    kind = header["WARC-Type"]
                    revisit = kind == "revisit"
                    rows.append(
                        (
                            header["WARC-Record-ID"],
                            kind,
                            header["WARC-Target-URI"],
                            header["WARC-Date"],
                            header.get("WARC-Refers-To"),
                            header["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                            int(header["X-Payload-Length"]) if revisit else len(payload),
                            *([None if revisit else payload] if payloads else []),
                        )
                    )
            yield pd.DataFrame(rows, columns=names)

    fields = _RECORD + ", payload binary" * payloads
    names = [field.split()[0] for field in fields.split(", ")]
    lines = spark.read.option("lineSep", SEPARATOR).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInPandas(parse, fields)


class LoserTree:
    """Merges sorted runs; each inner node remembers the loser of its match, so the next winner costs log(runs) matches."""

    def __init__(self, runs: list[list[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * max(len(runs), 1)
        for run in range(len(runs)):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` wins against run ``b``; a finished run always loses."""
        if self._heads[a] is None or self._heads[b] is None:
            return self._heads[b] is None and (self._heads[a] is not None or a < b)
        return (self._heads[a], a) < (self._heads[b], b)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self._runs)) // 2
        while node:
            other = self._losers[node]
            if other == -1:
                self._losers[node] = winner
                return
            if self._before(other, winner):
                self._losers[node], winner = winner, other
            node //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and (head := self._heads[winner := self._losers[0]]) is not None:
            yield head
            self._heads[winner] = next(self._runs[winner], None)
            self._replay(winner)


def capture_history(records: DataFrame, ranges: int | None = None, sample_per_range: int = 50) -> DataFrame:
    """All captures in global order of URL key, time and record: adds ``url_key`` and ``position``.

    Every task sorts the captures it holds into a local run and cuts the run
    at shared boundaries. Each range of keys then merges its pieces of all
    runs with a loser tree. Boundaries are quantiles of a sample of
    ``sample_per_range`` captures a range and include time and record, so one
    URL with very many captures spreads over ranges. ``position`` rises with the order over
    the whole history: the range number in the upper bits and the place in the
    range in the lower 40.
    """
    key = ["url_key", "date", "record_id"]
    captures = settle(records.withColumn("url_key", url_key(F.col("url"))))
    count = captures.count()
    ranges = ranges or max(1, -(-count // 50_000), min(captures.sparkSession.sparkContext.defaultParallelism, count // 1000))
    sample = bounded_sample(captures.select(key), key, max(20_000, ranges * sample_per_range), count).collect()
    ordered = sorted(tuple(row) for row in sample)
    cuts = [ordered[len(ordered) * i // ranges] for i in range(1, ranges)] if ordered else []
    columns = captures.columns

    def cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            run = batch.sort_values(key, ignore_index=True)
            part = [bisect_right(cuts, row) for row in zip(*(run[k] for k in key))]
            yield run.assign(part=part, place=np.arange(len(run)), run=task + number)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        order = [columns.index(k) for k in key]
        runs = []
        for _, piece in pieces.groupby("run", sort=True):
            rows = piece.sort_values("place")[columns].itertuples(index=False, name=None)
            runs.append([(*(row[i] for i in order), i, row) for i, row in enumerate(rows)])
        merged = [row[-1] for row in LoserTree(runs)]
        start = int(pieces["part"].iloc[0]) << 40
        return pd.DataFrame(merged, columns=columns).assign(position=np.arange(start, start + len(merged)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in captures.schema)
    runs = captures.mapInPandas(cut_runs, f"{schema}, part long, place long, run long")
    return runs.groupBy("part").applyInPandas(merge, f"{schema}, position long")

