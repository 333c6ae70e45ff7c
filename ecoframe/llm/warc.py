"""Write web records to WARC files and read them back record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoframe.llm.common import stored
from ecoframe.sources.tables import work_dir

#: A file is closed once it has this many bytes.
FILE_BYTES = 256_000_000
#: Bytes read from a file, or unpacked from a member, at a time.
CHUNK = 1 << 16
#: Payload bytes in one batch of rows handed to Spark.
BATCH_BYTES = 16_000_000

RECORD = "file string, offset long, record_type string, record_id string, target_uri string, refers_to string, payload binary, payload_digest string, problem string"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, record_id: str, uri: str, date: str, payload: bytes, payload_digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member of its own."""
    block = _HTTP + (payload if kind == "response" else b"")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _SAME}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _writer(folder: str, date: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(folder)
        out, path, files = None, "", []
        for batch in batches:
            for r in batch.itertuples(index=False):
                if out is None:
                    # A repeated task writes under other names, and only files that are reported count.
                    path = f"{top}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(path, compression=None)
                    files.append(path.removeprefix(top + "/"))
                payload_digest = base64.b32encode(bytes.fromhex(r.sha1)).decode()
                out.write(record(r.record_type, r.record_id, r.target_uri or "", date, r.payload or b"", payload_digest, r.refers_to))
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if files:  # a task without records writes none
            yield pd.DataFrame({"file": [f"{folder.rstrip('/')}/{f}" for f in files]})

    return run


def write_archives(pages: DataFrame, date: str) -> DataFrame:
    """Write ``pages`` (record_id, target_uri, payload, order) to WARC files; return their names.

    Of records with equal payloads, the one with the largest ``order`` is
    written as a response and the others as revisits that refer to it. A null
    payload is empty. Files go to a fresh folder on the cluster's shared
    storage; the result has one row (``file``) for each. ``date`` is the
    records' WARC-Date.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "warc")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top)
    rows = pages.select("record_id", "target_uri", "order", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = rows.groupBy("sha1").agg(F.max_by("record_id", "order").alias("held"))
    typed = rows.join(first, "sha1").select(
        F.when(F.col("record_id") == F.col("held"), "response").otherwise("revisit").alias("record_type"),
        "record_id",
        "target_uri",
        F.when(F.col("record_id") == F.col("held"), F.col("payload")).alias("payload"),  # a revisit has none
        "sha1",
        F.when(F.col("record_id") != F.col("held"), F.col("held")).alias("refers_to"),
    )
    return stored(typed.mapInPandas(_writer(folder, date), "file string"), "warc-files")


class _Member:
    """Reads one gzip member at a time from a stream, unpacking only as much as is asked for."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.offset = stream, b"", 0

    def start(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.unpack, self.ready = zlib.decompressobj(31), b""
        if not self.packed:
            self.packed = self.stream.read(CHUNK)
        return bool(self.packed)

    def _more(self) -> bool:
        if self.unpack.eof:
            return False
        if not self.packed:
            self.packed = self.stream.read(CHUNK)
            if not self.packed:
                raise EOFError("the file ends inside a record")
        before = len(self.packed)
        self.ready += self.unpack.decompress(self.packed, CHUNK)
        self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        self.offset += before - len(self.packed)
        return True

    def line(self) -> bytes:
        while b"\r\n" not in self.ready:
            if not self._more():
                raise ValueError("the headers have no end")
        found, self.ready = self.ready.split(b"\r\n", 1)
        return found

    def take(self, size: int) -> bytes:
        parts, missing = [], size
        while missing:
            if not self.ready and not self._more():
                raise ValueError(f"the record is {missing} bytes short")
            part, self.ready = self.ready[:missing], self.ready[missing:]
            parts.append(part)
            missing -= len(part)
        return b"".join(parts)

    def finish(self) -> bytes:
        """Read to the member's end and return what was left of it."""
        rest = self.ready
        self.ready = b""
        while self._more():
            rest, self.ready = (rest + self.ready)[:16], b""
        return rest


def records(stream: BinaryIO) -> Iterator[dict]:
    """The records of a WARC file in order, each framed by its Content-Length.

    ``problem`` is null for a sound record. A wrong digest or frame is named
    there and reading goes on; a damaged gzip member ends the file, because
    nothing after it can be placed.
    """
    member = _Member(stream)
    while member.start():
        row = dict.fromkeys(["record_type", "record_id", "target_uri", "refers_to", "payload", "payload_digest", "problem"]) | {"offset": member.offset}
        try:
            if not member.line().startswith(b"WARC/"):
                raise ValueError("the record has no version line")
            headers = {}
            while line := member.line():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            row["record_type"], row["target_uri"] = headers.get("warc-type"), headers.get("warc-target-uri")
            row["record_id"] = headers.get("warc-record-id", "").strip("<>") or None
            row["refers_to"] = headers.get("warc-refers-to", "").strip("<>") or None
            row["payload_digest"] = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            block = member.take(int(headers["content-length"]))
            payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
            if member.finish() != b"\r\n\r\n":
                row["problem"] = "the record does not end where its length says"
            elif (stated := headers.get("warc-block-digest")) and stated != f"sha1:{digest(block)}":
                row["problem"] = "the block digest differs"
            elif row["record_type"] != "revisit":
                row["payload"] = payload
                if row["payload_digest"] not in (None, digest(payload)):
                    row["problem"] = "the payload digest differs"
        except (ValueError, KeyError) as e:
            row["problem"] = str(e)
            member.finish()
        except (EOFError, zlib.error) as e:
            yield row | {"problem": str(e)}
            return
        yield row


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    for batch in batches:
        for file in batch["file"]:
            store, path = fs.FileSystem.from_uri(file)
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for row in records(stream):
                    rows.append(row | {"file": file})
                    size += len(row["payload"] or b"") + 1000
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the WARC files named in column ``file``, one file per task at a time.

    A file is read in one pass with bounded memory: packed bytes arrive in
    chunks and one record is held at once. Columns: :data:`RECORD`. A revisit
    has no payload of its own (see :func:`resolved`). An empty file has no
    records.
    """
    count = files.count()
    spread = files.select("file").repartition(max(1, min(count, 100_000)), "file")
    return spread.mapInPandas(_reader, RECORD)


def resolved(found: DataFrame) -> DataFrame:
    """Add ``payload_bytes``: a record's own payload size, or that of the record it refers to."""
    sizes = stored(
        found.select("record_id", "record_type", "refers_to", "payload_digest", "problem", F.octet_length("payload").cast("long").alias("own")), "warc-records"
    )
    held = sizes.where("record_type = 'response'").groupBy(F.col("record_id").alias("held")).agg(F.max("own").alias("held_bytes"))
    return sizes.join(held, F.col("refers_to") == F.col("held"), "left").select(
        "record_id", "record_type", "refers_to", "payload_digest", "problem", F.coalesce("own", "held_bytes").alias("payload_bytes")
    )
