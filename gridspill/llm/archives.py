"""Convert ARC web archives, the predecessor of WARC, and read WARC files.

An ARC file starts with a version block that names the fields of the header
lines to come; each record is a header line and as many bytes as it declares. The
converter gives every record what WARC asks for: an identifier, an ISO
timestamp, a type and digests. A record whose payload another record holds
already becomes a ``revisit`` that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill.llm.shipping import ship_code
from gridspill.sources.store import cut_lineage

RECORD_END = "\r\n\r\n"
# Records per WARC file, which bounds what a task holds when it reads one.
FILE_RECORDS = 20_000
RECORD = ("record_id string, uri string, ip string, date string, head string, payload binary, "
          "payload_digest string")
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(text: str) -> str:
    """An ARC date (14 digits, or fewer in old files) as WARC writes it."""
    digits = (text + "00000101000000"[len(text):])[:14] if text.isdigit() else "19700101000000"
    return datetime.strptime(digits, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def split_head(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their closing blank line, and what follows; old records may have no headers."""
    if body.startswith(b"HTTP/"):
        for blank in (b"\r\n\r\n", b"\n\n"):
            head, found, rest = body.partition(blank)
            if found:
                return head + found, rest
    return b"", body


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file of either version, plain or compressed.

    Version 1 header lines have five fields, version 2 lines ten; the version
    block's last line names them. The declared length is always the last field,
    and the URL may contain spaces.
    """
    file = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    fields = None
    while line := file.readline():
        if not line.strip():
            continue
        at = file.tell() - len(line)
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        body = file.read(int(values[-1]))
        if fields is None or values[0].startswith("filedesc://"):
            fields = body.decode("utf-8", "replace").strip().split("\n")[-1].split(" ")
            continue
        spare = len(values) - len(fields)
        values = [" ".join(values[:spare + 1]), *values[spare + 1:]]
        named = dict(zip((f.lower() for f in fields), values, strict=True))
        head, payload = split_head(body)
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
               "uri": named["url"], "ip": named["ip-address"], "date": iso_date(named["archive-date"]),
               "head": head.decode("latin-1"), "payload": payload, "payload_digest": sha1(payload)}


def batches_of(rows: Iterator[dict], size: int = 500) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held)
            held = []
    if held:
        yield pd.DataFrame(held)


def read_arcs(arcs: DataFrame) -> DataFrame:
    """The records in ARC files given as ``(path, content)``, as Spark's ``binaryFile`` source reads them."""
    ship_code(arcs.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from batches_of(arc_records(path, content))

    return arcs.select("path", "content").where("content is not null").mapInPandas(parse, RECORD)


def warc_record(row: dict) -> bytes:
    """A response record, or a revisit if ``refers_to`` is set; the end of record isn't included."""
    revisit = isinstance(row["refers_to"], str)
    head = row["head"].encode("latin-1")
    block = head if revisit else head + row["payload"]
    lines = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {row['date']}",
             f"WARC-Target-URI: {row['uri']}", f"WARC-IP-Address: {row['ip']}",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"WARC-Block-Digest: sha1:{sha1(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def convert_arcs(arcs: DataFrame, folder: str, prefer: Column, least_bytes: int = 0) -> None:
    """Write the records of ``arcs(path, content)`` as compressed WARC files to ``folder``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest ``prefer`` (an expression over the record's columns) is the response
    and the others revisit it. Ties go to the larger record id. Payloads of a
    hot group are never brought together: only digests are grouped.

    Missing contents are skipped; no records give an empty folder.
    """
    records = read_arcs(arcs)
    # Small rows that are read twice; without this, so would the archives be.
    brief = cut_lineage(records.where(F.octet_length("payload") >= least_bytes).select(
        "record_id", "payload_digest", F.struct(prefer.alias("prefer"), "record_id").alias("order")))
    first = brief.groupBy("payload_digest").agg(F.max("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (brief.join(first, "payload_digest").where("record_id != first.record_id")
                .select("record_id", F.col("first.record_id").alias("refers_to")))

    @F.pandas_udf("binary")
    def build(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([warc_record(r) for r in rows.to_dict("records")], dtype=object)

    joined = records.join(revisits, "record_id", "left")
    # The text writer puts the record's end after each row; bytes pass it unchanged.
    (joined.select(build(F.struct(*joined.columns)).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of a compressed WARC file."""
    with gzip.open(io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            named = {}
            while (line := file.readline().decode("utf-8").rstrip("\r\n")):
                name, _, value = line.partition(": ")
                named[name.lower()] = value
            head, payload = split_head(file.read(int(named["content-length"])))
            yield {"record_id": named["warc-record-id"], "record_type": named["warc-type"],
                   "uri": named["warc-target-uri"], "date": named["warc-date"], "head": head.decode("latin-1"),
                   "payload": payload, "payload_digest": named["warc-payload-digest"].removeprefix("sha1:"),
                   "intact": named["warc-type"] == "revisit" or
                   sha1(payload) == named["warc-payload-digest"].removeprefix("sha1:"),
                   "refers_to": named.get("warc-refers-to")}


def read_warcs(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the WARC files in ``folder``.

    ``payload_bytes`` is the length of the payload as stored, 0 for revisits;
    ``intact`` tells whether a stored payload has its declared digest. Without
    ``with_payload``, payloads are checked but not returned.
    """
    ship_code(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = (r | {"payload_bytes": len(r["payload"]), "payload": r["payload"] if with_payload else None}
                        for r in warc_records(content))
                yield from batches_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(
        parse, "record_id string, record_type string, uri string, date string, head string, payload binary, "
               "payload_digest string, intact boolean, refers_to string, payload_bytes long")
