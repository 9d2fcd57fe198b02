"""WARC archives of web pages, read back as a table of chunks.

Writing gives each page a record; a page whose payload equals an earlier page's
becomes a revisit of it.  Reading streams each archive: a payload appears as
rows of (record, chunk number), each with the digest of all bytes so far, so no
reader ever holds a whole record and the last chunk's digest is the payload's.

Defined results: a NULL page is an empty payload; payloads under min_revisit
bytes are always stored; rows that repeat the first page's id are stored too;
pages without an id come last; an empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.stores import locate, new_file
from ladle.llm.tables import settle, small_side, work_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id string, chunk int, last boolean, record_type string, refers_to string, url string, "
          "declared_bytes long, declared_digest string, bytes_so_far long, digest_so_far string, data binary")


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 min_revisit: int = 100, broadcast_rows: int = 100_000) -> DataFrame:
    """Per page: payload, its size and digest, record type and the page that it revisits."""
    payload = F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload")).withColumns({
                            "size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    copies = rows.where(F.col("size") >= min_revisit).groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = small_side(settle(copies.withColumnRenamed("digest", "of"), "warc-copies"), broadcast_rows)
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return rows.join(first, rows["digest"] == first["of"], "left").select(
        "page_id", "url", "payload", "size", "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_page")).alias("refers_to"))


def _record(page, url, size, digest, kind, refers_to, payload) -> tuple[bytes, pa.Buffer | bytes]:
    """Header bytes (WARC and HTTP) and the stored payload of one record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    stored = payload if kind == "response" else b""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
              "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(stored)}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http
    return head.encode(), stored


def write_archives(records: DataFrame) -> DataFrame:
    """Write planned records, one gzip member each and one archive per task; return the settled list of paths."""
    home = work_folder(records.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = new_file(home, ".warc.gz"), None
        for batch in batches:
            others = batch.drop_columns(["payload"]).to_pylist()
            for row, payload in zip(others, batch.column("payload")):
                if out is None:
                    store, inner = locate(path)
                    out = store.open_output_stream(inner, compression=None)
                head, stored = _record(row["page_id"], row["url"], row["size"], row["digest"],
                                       row["record_type"], row["refers_to"], payload.as_buffer())
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
                    member.write(head)
                    member.write(stored)
                    member.write(b"\r\n\r\n")
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return settle(records.mapInArrow(write, "path string"), "warc-manifest")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    found = {}
    for line in lines:
        if line in (b"\r\n", b"\n", b""):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(uri: str | None) -> str | None:
    return uri.removeprefix("<urn:page:").removesuffix(">") or None if uri else None


def chunks(stream: io.BufferedReader, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """The chunk rows of an open, uncompressed archive stream."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            continue  # the empty lines between records
        head = _fields(iter(stream.readline, b""))
        left = int(head["content-length"])
        size_line = [0]

        def counted() -> Iterator[bytes]:
            while size_line[0] < left and (line := stream.readline(left - size_line[0])):
                size_line[0] += len(line)
                yield line

        http = _fields(counted())
        left -= size_line[0]
        digest, seen, n = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            left -= len(data)
            seen += len(data)
            digest.update(data)
            last = not left or not data
            yield (_page(head["warc-record-id"]), n, last, head["warc-type"], _page(head.get("warc-refers-to")),
                   head.get("warc-target-uri"), int(http.get("content-length", -1)),
                   head.get("warc-payload-digest", "").removeprefix("sha256:"), seen, digest.hexdigest(),
                   data if with_data else None)
            n += 1
            if last:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """Stream the archives in column ``path`` into rows of chunks; see CHUNKS for the columns."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = pa.schema([(n, {"chunk": pa.int32(), "last": pa.bool_(), "declared_bytes": pa.int64(),
                            "bytes_so_far": pa.int64(), "data": pa.binary()}.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, inner = locate(path)
            with store.open_input_stream(inner, compression=None) as raw:
                rows, held = [], 0
                for row in chunks(io.BufferedReader(gzip.GzipFile(fileobj=raw)), chunk_bytes, with_data):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) >= 5000 or held >= 8 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def payloads(chunk_rows: DataFrame) -> DataFrame:
    """One row per record from its last chunk; a revisit has the size and digest that its headers declare."""
    stored = F.col("record_type") == "response"
    return chunk_rows.where("last").select(
        "page_id", "url", F.when(stored, F.col("bytes_so_far")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type", "refers_to",
        (~stored | (F.col("digest_so_far") == F.col("declared_digest"))).alias("intact"))
