"""Web archives: writing WARC records, reading them back, and merging their capture indexes.

``write_archives`` stores one record per page in plain WARC 1.1 files through Spark's text
writer. Equal payloads are stored once: the first record is a response, the others revisit it.

Every record of an archive names the archive's own random id first. No payload can hold that id, so
files of any size are cut there and read by many tasks, a record at a time.

``capture_history`` reads archives and orders all captures by URL key and time, as an external
merge: each batch of captures is sorted where it was read, cut at the borders of key ranges, and
sent as one packed row per range; each range then merges its sorted slices with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import matching, stored, table
from ridelake.llm.words import sliced, utf8_texts
from ridelake.sources.layers import workspace

END = "\r\n\r\n"
#: Captures in one range of the merged index, about.
CAPTURES_PER_RANGE = 50_000
#: Captures looked at to place the borders of ranges: so many at least, and so many for each range.
BORDER_SAMPLE, BORDER_SAMPLE_PER_RANGE = 20_000, 20
#: An archive's first line and the field that holds its id.
RECORD_START = "WARC/1.1\r\nWARC-Warcinfo-ID: "

CAPTURE = [
    ("url_key", pa.string()),
    ("captured_at", pa.string()),
    ("page_id", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
]
_NAMES = [name for name, _ in CAPTURE]
_SCHEMA = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, without the algorithm's name."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a WARC record per row of ``pages`` (``page_id, url, html, captured_at``) to files in ``path``.

    The payload is ``html`` in UTF-8; NULL is empty. Of records with equal payloads of at least
    ``least_bytes``, the one with the smallest ``page_id`` is a response and the others revisit
    it; smaller payloads are all stored. Rows with the same ``page_id`` and payload are stored
    alike. A row without ``page_id`` revisits a row that has one, or is a response. Line breaks
    in URLs become ``%0D`` and ``%0A``; NULL URLs are left out of their record.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", "html", "captured_at", payload_digest(payload).alias("digest"), F.octet_length(payload).alias("size"))
    light = sized.where(F.col("size") >= least_bytes).select("page_id", "digest")
    first = light.groupBy(F.struct("digest").alias("same")).agg(F.min("page_id").alias("refers_to")).select("same.digest", "refers_to")
    revisits = stored(
        light.join(first, "digest")
        .where((F.col("page_id") > F.col("refers_to")) | (F.col("page_id").isNull() & F.col("refers_to").isNotNull()))
        .distinct(),
        "revisits",
    )
    rows = matching(sized, revisits, ["page_id", "digest"], "left")
    is_revisit = F.col("refers_to").isNotNull()
    head = F.concat_ws(
        "\r\n",
        F.lit(f"{RECORD_START}<{uuid.uuid4().urn}>"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.when(is_revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
    )
    # The HTTP header of a revisit keeps the length of the payload that it leaves out.
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    body = F.when(is_revisit, "").otherwise(F.coalesce("html", F.lit("")))
    length = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("size"))
    record = F.concat(head, F.lit("\r\nContent-Length: "), length, F.lit(END), http, body)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def url_key(url: str) -> str:
    """A key that sorts a site's pages together: reversed host labels, then the rest of the URL."""
    found = re.match(r"[^:/?#]+://([^/?#]*)(.*)", url, re.S)
    if not found:
        return url
    host, rest = found.groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def parse_record(record: memoryview) -> tuple:
    """The capture of one WARC record, from behind its id on. Responses are measured and digested anew."""
    head, at = b"", 0
    while END.encode() not in head:
        head, at = head + record[at : at + 4096], at + 4096
    end = head.index(END.encode())
    fields = dict(line.split(": ", 1) for line in head[:end].decode("utf-8", "replace").split("\r\n"))
    block = record[end + 4 : end + 4 + int(fields["Content-Length"])]
    start = bytes(block[:4096])
    http = start.index(END.encode())
    page, target = (re.search(r"urn:page:(-?\d+)", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "response":
        payload = block[http + 4 :]
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(re.search(rb"Content-Length: (\d+)", start[:http])[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (
        url_key(fields.get("WARC-Target-URI", "")),
        fields.get("WARC-Date", ""),
        int(page[1]) if page else None,
        size,
        digest,
        fields["WARC-Type"],
        int(target[1]) if target else None,
    )


def _order(capture: tuple) -> tuple:
    """URL key, time, then page; captures without a page last."""
    return capture[0], capture[1], capture[2] is None, capture[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of captures with a loser tree.

    Each inner node keeps the loser of the match below it, so the next winner needs one
    comparison per level. A used-up run loses every match.
    """
    k = len(runs)
    places = [0] * k
    heads = [(0, _order(run[0])) if run else (1,) for run in runs]
    losers = [0] * k
    # Leaves are nodes k to 2k-1; the winner of nodes 2i and 2i+1 moves up to node i.
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] != (1,):
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = (0, _order(runs[best][places[best]])) if places[best] < len(runs[best]) else (1,)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    columns = zip(*captures, strict=True) if captures else [[]] * len(CAPTURE)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, CAPTURE, strict=True)], names=_NAMES)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in ``path``, ordered by URL key, time and page over all partitions.

    Columns: ``url_key, captured_at, page_id, payload_bytes, payload_digest, record_type,
    refers_to``. An empty folder gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield _batch(sorted((parse_record(text.data) for text in utf8_texts(batch.column("value"))), key=_order))

    # The lines of an archive up to its first id.
    opening = spark.read.option("lineSep", "\r\n").text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    boundary = f"WARC/1.1\r\n{opening['value']}\r\n" if opening else END
    records = spark.read.option("lineSep", boundary).text(path).where("value != ''")
    runs = stored(records.mapInArrow(read, _SCHEMA), "capture-runs")
    total = runs.count()
    ranges = max(1, round(total / CAPTURES_PER_RANGE))
    order = ["url_key", "captured_at", "page_id"]
    share = min(1.0, max(BORDER_SAMPLE, BORDER_SAMPLE_PER_RANGE * ranges) / max(total, 1))
    sample = sorted(_order(tuple(r)) for r in runs.select(*order).sample(share, seed=1).collect())
    borders = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = sorted(zip(*(c.to_pylist() for c in batch.columns), strict=True), key=_order)
            cuts = [0, *(bisect_left(run, border, key=_order) for border in borders), len(run)]
            parts = [(i, run[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _ in parts], pa.int32()),
                    pa.array([[dict(zip(_NAMES, c, strict=True)) for c in part] for _, part in parts], pa.list_(pa.struct(CAPTURE))),
                ],
                names=["range", "run"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, list] = {}
        for batch in batches:
            for i, run in zip(batch.column("range").to_pylist(), batch.column("run").to_pylist(), strict=True):
                slices.setdefault(i, []).append([tuple(c.values()) for c in run])
        for i in sorted(slices):
            waiting = []
            for capture in merge_runs(slices[i]):
                waiting.append(capture)
                if len(waiting) == 10_000:
                    yield _batch(waiting)
                    waiting = []
            yield _batch(waiting)

    packed = runs.mapInArrow(slice_runs, f"range int, run array<struct<{_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")
    return packed.repartitionByRange(ranges, "range").mapInArrow(merge, _SCHEMA)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture history of all pages, through archives written to the shared folder.

    Page ids rise with the crawl, so they serve as capture times, in microseconds.
    """
    pages = table(spark, data_dir, "pages").withColumn("captured_at", F.timestamp_micros(F.coalesce("page_id", F.lit(0))))
    path = workspace(spark, "archives")
    write_archives(pages, path)
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
