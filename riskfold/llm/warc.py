"""Web pages as WARC archives: a deterministic, sharded writer and its reader.

Pages are range-partitioned by their key and sorted, so a shard holds a known range and its
records always come in the same order. Each task writes its shard as one or more gzipped
files, starting another when one has reached a compressed size. A file is written under a
temporary name and renamed when complete; the manifest, a table of all files with their record
counts and digests, is written last. Readers take only files that a manifest names, so a lost
executor or a failed run leaves nothing half-written to be read.

Pages with equal payloads are stored once: the one with the smallest key is a ``response``, the
others are ``revisit`` records that refer to it. Record ids, dates and boundaries follow from the
data and the arguments alone, so the same pages give the same files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.common import key_bounds, range_of, stored

UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Extension fields that hold a page's key, which WARC has no field for.
KEY, REFERS_TO_KEY = "X-Page-Key", "X-Refers-To-Page-Key"
PRINTABLE = "".join(map(chr, range(33, 127)))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: int | None, digest: str, repeat: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {digest} {repeat}').urn}>"


def record(key: int | None, url: str | None, payload: bytes, first: int | None, is_revisit: bool, repeat: int, date: str) -> bytes:
    """One WARC/1.1 record. A revisit has the page's HTTP header but no payload."""
    digest = payload_digest(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if is_revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(key, digest, repeat),
        "WARC-Date": date,
        # Spaces, control and non-ASCII characters can't stand in a header.
        "WARC-Target-URI": quote(url, safe=PRINTABLE) if url else "about:blank",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Length": str(len(block)),
    }
    if key is not None:
        fields[KEY] = str(key)
    if is_revisit:
        fields |= {"WARC-Profile": UNCHANGED, "WARC-Refers-To": _record_id(first, digest, 0)}
        if first is not None:
            fields[REFERS_TO_KEY] = str(first)
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _write_shard(batches: Iterator[pd.DataFrame], folder: str, least_revisit: int, file_bytes: int,
                 level: int, date: str) -> Iterator[pd.DataFrame]:
    """Write a partition's sorted pages; rows of the manifest come out.

    Before a page's own row may come one that says which page its payload was first seen on.
    """
    store, root = fs.FileSystem.from_uri(folder)
    out, files, number = None, [], 0
    known: dict[str, int] = {}  # of the page at hand: payload digest -> key of its first page
    last_key, seen = object(), {}

    def close() -> None:
        nonlocal out
        if out:
            out["stream"].close()
            # Every attempt at a task writes equal bytes, so the last to finish may replace the file.
            store.move(f"{root}/{out['temporary']}", f"{root}/{out['file']}")
            files.append((out["file"], out["records"], out["size"], out["digest"].hexdigest()))
            out = None

    for pages in batches:
        for shard, key, url, payload, first in pages[["shard", "key", "url", "payload", "first"]].itertuples(index=False):
            key = None if pd.isna(key) else int(key)
            if key != last_key:
                last_key, known, seen = key, {}, {}
            digest = hashlib.sha1(payload).digest() if payload is not None else b""
            if payload is None:  # a note on the key's payloads, not a page
                known[url] = int(first)
                continue
            first = known.get(digest.hex(), key)
            repeat = seen[digest] = seen.get(digest, -1) + 1
            if out is None:
                name = f"pages-{shard:05d}-{number:04d}.warc.gz"
                temporary = f"{name}.{uuid.uuid4().hex}.tmp"
                out = {"file": name, "temporary": temporary, "records": 0, "size": 0, "digest": hashlib.sha256(),
                       "stream": store.open_output_stream(f"{root}/{temporary}", compression=None)}
                number += 1
            is_revisit = first != key or repeat > 0 and len(payload) >= least_revisit
            made = record(key, url, payload, first, is_revisit, repeat, date)
            squeeze = zlib.compressobj(level, wbits=31)  # each record is a gzip member of its own
            member = squeeze.compress(made) + squeeze.flush()
            out["stream"].write(member)
            out["digest"].update(member)
            out["records"] += 1
            out["size"] += len(member)
            if out["size"] >= file_bytes:
                close()
    close()
    yield pd.DataFrame(files, columns=["file", "records", "bytes", "sha256"])


def write_warc(pages: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_revisit: int = 0, file_bytes: int = 256 << 20, shards: int | None = None, level: int = 4,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` under ``folder`` and return the manifest.

    The payload is the html in UTF-8; a null html is empty. Payloads of at least
    ``least_revisit`` bytes are stored once. ``folder`` must be new, and a place that all
    executors reach (a path, or a URI that Arrow can open). ``shards`` is the number of key
    ranges, one a shuffle partition unless given. Null keys go first; of repeated keys with
    equal payloads the first is the response. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    # Only keys and digests take part in finding equal payloads.
    digests = stored(pages.select(F.col(key_col).cast("long").alias("key"), F.sha1(payload).alias("digest"),
                                  F.length(payload).alias("size")), "payload-digests")
    firsts = (digests.where(F.col("size") >= least_revisit).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    notes = digests.join(stored(firsts, "payload-digests"), "digest").where("key <> first").distinct()
    bounds = key_bounds(digests, "key", shards)
    rows = pages.select(F.col(key_col).cast("long").alias("key"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.lit(None).cast("long").alias("first"))
    rows = rows.unionByName(notes.select("key", F.col("digest").alias("url"), F.lit(None).cast("binary").alias("payload"), "first"))
    placed = (rows.withColumn("shard", range_of(F.col("key"), bounds)).repartitionById(len(bounds) + 1, F.col("shard"))
              .sortWithinPartitions(F.col("key"), F.col("payload").isNotNull(), F.col("url")))
    store, root = fs.FileSystem.from_uri(f"{folder}/files")
    store.create_dir(root, recursive=True)
    write = partial(_write_shard, folder=f"{folder}/files", least_revisit=least_revisit, file_bytes=file_bytes,
                    level=level, date=date)
    placed.mapInPandas(write, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a gzipped WARC file given in chunks."""
    inflate, parts = zlib.decompressobj(wbits=31), []
    for chunk in chunks:
        while chunk:
            parts.append(inflate.decompress(chunk))
            chunk = inflate.unused_data
            if inflate.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, rest[:int(headers["Content-Length"])]
                inflate, parts = zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("a WARC file ends within a record")


def _read_files(batches: Iterator[pd.DataFrame], folder: str, with_payload: bool) -> Iterator[pd.DataFrame]:
    store, root = fs.FileSystem.from_uri(folder)
    columns = ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    for files in batches:
        for name, wanted in files[["file", "records"]].itertuples(index=False):
            rows, count, held = [], 0, 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for headers, block in parse_records(iter(lambda: stream.read(1 << 20), b"")):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                    row = (headers.get(KEY), headers["WARC-Target-URI"], size, digest, kind, headers.get(REFERS_TO_KEY))
                    rows.append(row + (payload if kind == "response" else None,) * with_payload)
                    count, held = count + 1, held + len(payload) * with_payload
                    if len(rows) == 10_000 or held > 1 << 25:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            if count != wanted:
                raise ValueError(f"{name} has {count} records; the manifest says {wanted}")
            yield pd.DataFrame(rows, columns=columns)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """(key, url, payload_bytes, payload_digest, record_type, refers_to) of every archived page.

    Files are read in parallel, record by record. Responses' digests are computed again and
    must match. For revisits, size and digest are those of the payload they refer to.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.repartition(max(1, manifest.count()), "file")
    schema = "key string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    read = partial(_read_files, folder=f"{folder}/files", with_payload=with_payload)
    rows = files.mapInPandas(read, schema + ", payload binary" * with_payload)
    return rows.withColumns({"key": F.col("key").cast("long"), "refers_to": F.col("refers_to").cast("long")})
