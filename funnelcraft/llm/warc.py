"""Write web pages to compressed WARC archives and read them back."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.llm.staging import stage
from funnelcraft.sources.tables import new_work_dir

#: An empty skippable frame. Spark's text writer puts it after every record; readers of Zstandard pass over it.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Magic number of the leading frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records that an archive's dictionary is built from, at most, and of the dictionary itself.
SAMPLE, DICTIONARY = 4 << 20, 64 << 10
#: Bytes of payload in an archive, about, where there is enough for that; a reader holds an archive in memory.
ARCHIVE = 256 << 20


def record(page: object, url: str | None, payload: bytes, size: int, digest: str, refers_to: object) -> bytes:
    """One WARC record. A revisit has the headers of the answer, without its body, and names the record that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\r\n]", " ", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least: int = 1000, files: int | None = None) -> None:
    """Write a record per page to ``path``, as archives of Zstandard frames.

    Of pages with equal payloads of ``least`` bytes or more, the one with the largest id is
    stored in full, and the others as revisits of it; so are all smaller ones. Rows that share the largest
    id are all stored in full. A null payload is empty.

    Each archive begins with a skippable frame holding a dictionary built from its own first
    records; every record is a frame of its own, compressed with it. Pages are dealt evenly
    over ``files`` archives; by default one per shuffle partition, or more if they would
    hold over ``ARCHIVE`` bytes of payload. Spark's own writer commits them, so a lost
    executor leaves no torn file.
    """
    spark = pages.sparkSession
    if files is None:
        total = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
        files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ARCHIVE))
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("size", F.length("payload")).withColumn("digest", F.sha1("payload"))
    shared = stage(rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("copies"))
                   .where("copies > 1").select(F.col("digest").alias("same"), "original"), "payloads")
    large = F.when(F.col("size") >= least, F.col("digest"))
    marked = rows.join(shared, large == F.col("same"), "left").withColumn("refers_to", F.when(F.col("page") != F.col("original"), F.col("original")))

    def archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*(batch.column(k) for k in range(6)), strict=True):
                    yield record(*(x.as_py() for x in row))

        source, first, size = records(), [], 0
        for one in source:
            first.append(one)
            size += len(one)
            if size > SAMPLE:
                break
        if not first:
            return
        try:
            trained = zstandard.train_dictionary(DICTIONARY, [x[:DICTIONARY] for x in first]).as_bytes()
        except zstandard.ZstdError:  # too little to train on: the records themselves serve
            trained = b"".join(first)[:DICTIONARY]
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained), write_content_size=True)
        yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained])], ["frame"])
        frames: list[bytes] = []
        for one in chain(first, source):
            frames.append(writer.compress(one))
            if len(frames) == 200:
                yield pa.RecordBatch.from_arrays([pa.array(frames)], ["frame"])
                frames = []
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    (marked.select("page", "url", "payload", "size", "digest", "refers_to").repartition(files, F.xxhash64("page"))
     .mapInArrow(archive, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


_HEADER = re.compile(rb"(WARC-Type|WARC-Record-ID|WARC-Payload-Digest|WARC-Refers-To|WARC-Target-URI): ?([^\r]*)\r\n")


def parse(data: bytes) -> dict[str, object]:
    """Headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    found = {k.decode(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
    http, _, body = rest.partition(b"\r\n\r\n")
    name = lambda key: found[key].removeprefix("<urn:page:").removesuffix(">") if key in found else None
    return {"page_id": name("WARC-Record-ID"), "url": found.get("WARC-Target-URI"), "record_type": found["WARC-Type"],
            "refers_to": name("WARC-Refers-To"), "payload_digest": found["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": body[:-4] if found["WARC-Type"] == "response" else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row per record of the archives in ``path``: ``page_id`` (string), ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and, if wanted, ``payload`` (null for revisits).

    A response whose payload doesn't have the length and digest that its headers give fails the read.
    """
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", *["payload"] * with_payload]
    kinds = [pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string() for c in columns]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _rows(memoryview(content.as_buffer()), columns, kinds)

    schema = ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'binary' if c == 'payload' else 'string'}" for c in columns)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, schema)


def _rows(data: memoryview, columns: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    reader, at, rows = zstandard.ZstdDecompressor(), 0, []
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if magic == DICTIONARY_FRAME:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            step = data[at : at + (64 << 10)]
            parts.append(frame.decompress(step))
            at += len(step)
        at -= len(frame.unused_data)
        row = parse(b"".join(parts))
        body = row["payload"]
        if body is not None and (len(body), hashlib.sha1(body).hexdigest()) != (row["payload_bytes"], row["payload_digest"]):
            raise ValueError(f"damaged record {row['page_id']}")
        rows.append(row)
        if len(rows) == 500:
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(columns, kinds, strict=True)], columns)
            rows = []
    yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(columns, kinds, strict=True)], columns)


def new_archive_dir(spark: SparkSession) -> str:
    """A new folder for archives under the cluster's shared folder."""
    return new_work_dir(spark, "warc")
