"""Writing web pages as WARC archives, and merging the archives' indexes.

Pages are written as WARC 1.1 records by Spark's text writer, one archive per
task.  Of pages with equal payloads of at least ``least`` bytes only one is stored
as a response; the others are revisit records that refer to it.

Reading an archive gives its index entries.  Each task sorts those of its part
by URL key, capture time and page: a run.  Runs are written to storage.  To merge
them, the key space is cut into ranges of bounded size, and each range merges its
part of all runs with a loser tree.  The result is in global order, so every URL's
captures stand together, oldest first.

All records of a collection name the same WARC-Warcinfo-ID directly after the
version line.  Archives are split into records there; the random id keeps page
contents from looking like a record's start.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.session import fresh_folder

END = "\r\n\r\n"
LEAST_REVISIT = 1000
RECORDS_PER_ARCHIVE = 100_000
RANGE_ROWS = 50_000
ORDER = ["url_key", "captured_at", "page_id"]


def _begin(collection: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{collection}>\r\n"


def write_archives(pages: DataFrame, path: str, collection: str,
                   least: int = LEAST_REVISIT) -> None:
    """Write one record per page (page_id, url, html) to new archives in ``path``.

    Of equal payloads of at least ``least`` bytes the page with the largest
    page_id is the response; if it is repeated, each of its rows is.  Null html
    is an empty payload.  Archives are gzip files of at most
    RECORDS_PER_ARCHIVE records.
    """
    html = F.coalesce("html", F.lit(""))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    rows = pages.select(
        page.alias("page"), F.col("page_id"), html.alias("html"), F.octet_length(html).alias("n"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.sha1(html.cast("binary")).alias("digest"))
    # Short payloads are never compared, so each has a key of its own.
    rows = rows.withColumn("same", F.when(F.col("n") >= least, F.col("digest")).otherwise(
        F.concat("page", F.lit("-"), "digest")))
    last = rows.where(F.col("n") >= least).groupBy("same").agg(
        F.max("page_id").alias("last"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = rows.join(last.drop("copies"), "same", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("last")) & F.col("last").isNotNull(),
                         F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("n").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(_begin(collection)),
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "page", F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("last").cast("string"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                  "identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def url_key(url: Column) -> Column:
    """Sort key that keeps the pages of a host and its subdomains together."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:www\.)?", "")
    host = F.regexp_extract(bare, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_extract(bare, r"^[^/?#]*(.*)$", 1))


def read_archives(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Index entries of all records, with length and digest of their full payloads.

    A response's payload is measured as stored; a revisit's length and digest are
    those its headers give.  A record that is shorter than it says fails the job.
    """
    begin = _begin(collection)
    text = spark.read.option("lineSep", END + begin).text(path).select(
        "value", F.col("_metadata.file_name").alias("archive"))
    part = F.split("value", END, 3)
    rows = text.select("archive", part[0].alias("head"), part[1].alias("http"), part[2].alias("rest"))
    field = lambda source, name: F.regexp_extract(source, rf"(?:^|\n){name}: ?<?(?:urn:page:|sha1:)?"
                                                  r"([^\r\n>]*)", 1)
    stated = field("http", "Content-Length").cast("long")
    is_response = field("head", "WARC-Type") == "response"
    payload = F.substring(F.col("rest").cast("binary"), F.lit(1), stated.cast("int"))
    digest = F.when(is_response, F.sha1(payload)).otherwise(field("head", "WARC-Payload-Digest"))
    whole = ~is_response | (F.octet_length(payload) == stated)
    return rows.select(
        F.when(whole, field("head", "WARC-Record-ID").try_cast("long"))
        .otherwise(F.raise_error(F.lit("archive record is cut off"))).alias("page_id"),
        url_key(field("head", "WARC-Target-URI")).alias("url_key"),
        field("head", "WARC-Date").alias("captured_at"), field("head", "WARC-Type").alias("record_type"),
        stated.alias("payload_bytes"), digest.alias("payload_digest"),
        field("head", "WARC-Refers-To").try_cast("long").alias("refers_to"), "archive")


def merge_runs(keys: list, starts: list[int]) -> list[int]:
    """Positions of ``keys`` in order, given where each sorted run starts.

    A loser tree holds, at each inner node, the run that lost the comparison
    there.  Taking the smallest key replays one path: log2(runs) comparisons.
    """
    ends, at, runs = [*starts[1:], len(keys)], list(starts), len(starts)
    first, tree, out = runs, [runs] * max(runs, 1), []

    def loses(a: int, b: int) -> bool:
        """Whether run ``a`` comes after run ``b``; ``first`` precedes all until replaced."""
        if a == first or b == first:
            return b == first
        if at[a] == ends[a] or at[b] == ends[b]:
            return at[a] == ends[a]
        return (keys[at[a]], a) > (keys[at[b]], b)

    def replay(run: int) -> None:
        node = (run + runs) // 2
        while node:
            if loses(run, tree[node]):
                run, tree[node] = tree[node], run
            node //= 2
        tree[0] = run

    for run in reversed(range(runs)):
        replay(run)
    for _ in keys:
        run = tree[0]
        out.append(at[run])
        at[run] += 1
        replay(run)
    return out


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range; its rows arrive run by run, a run ends where keys go down."""
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches)
        keys = list(zip(*(rows.column(c).to_pylist() for c in ORDER[:2]),
                        (-1 << 63 if x is None else x for x in rows.column("page_id").to_pylist())))
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] < keys[i - 1]]
        yield from rows.take(pa.array(merge_runs(keys, starts), pa.int64())).to_batches()


def merge_indexes(entries: DataFrame) -> DataFrame:
    """Capture histories: all index entries in global order of URL key, time and page.

    Partitions follow each other in that order.  A URL with very many captures is
    cut by time and page like any other range.
    """
    runs = stored(entries.sortWithinPartitions(*ORDER), "index-runs")
    ranges = runs.count() // RANGE_ROWS + 1
    return runs.repartitionByRange(ranges, *ORDER).mapInArrow(_merge_range, runs.schema)


def capture_histories(pages: DataFrame) -> DataFrame:
    """Archive all pages below the shared checkpoint folder and merge the archives' indexes."""
    spark, collection = pages.sparkSession, str(uuid.uuid4())
    path = fresh_folder(spark, "archives")
    write_archives(pages, path, collection)
    return merge_indexes(read_archives(spark, path, collection))
