"""Web archives packaged in ZIP files: written in parallel, read by ranges.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj``, both stored without further compression, so that any record can be
read with one range request. The reader finds the members through the package's central
directory, in its ZIP64 form where sizes need it, and extracts nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches
from shoplens.session import new_run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
# Neighbouring records are read together up to this size.
RANGE_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A member's place in a package: where its header begins, and how many bytes follow it.

    ``method`` 0 means that these are stored as they are.
    """

    header: int
    size: int
    method: int


def _wide(extra: bytes, size: int, packed: int, offset: int) -> tuple[int, int]:
    """The packed size and the offset, from the ZIP64 field where they do not fit.

    That field lists, in this order, only the values that are all ones in the header.
    """
    at = 0
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, at + 4))
            _, packed, offset = [next(wide) if x == 0xFFFFFFFF else x for x in (size, packed, offset)]
        at += 4 + n
    return packed, offset


def package_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP package by name, read from its central directory."""
    total = file.size()
    tail_at = max(0, total - 65557 - 20)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        length, start = struct.unpack("<QQ", file.read_at(16, at + 40))
    directory, members, at = file.read_at(length, start), {}, 0
    while directory[at:at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, size, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        after = at + 46 + name
        packed, offset = _wide(directory[after:after + extra], size, packed, offset)
        members[directory[at + 46:after].decode()] = Member(offset, packed, method)
        at = after + extra + comment
    return members


def stored_at(file: pa.NativeFile, members: dict[str, Member], name: str) -> int:
    """Where the bytes of a stored member begin: after its header, whose length only it tells."""
    if members[name].method:
        raise ValueError(f"{name} is compressed as a whole: its records have no ranges")
    return members[name].header + 30 + sum(struct.unpack("<HH", file.read_at(4, members[name].header + 26)))


def _record(row: dict, date: str) -> tuple[dict, bytes]:
    """The index entry and the gzip member of one record."""
    payload = (row["payload"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["owner"] is not None and row["owner"] != row["id"]
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"]) if row["url"] else None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<urn:record:{row['id']}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": f"<urn:record:{row['owner']}>" if revisit else None,
              "WARC-Profile": PROFILE if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return {"url": uri, "digest": digest}, gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def _writer(folder: str, date: str, package_bytes: int):
    def write_package(rows: Iterator[dict]) -> tuple[str, int]:
        """Write rows up to the size of a package; its path and number of records."""
        store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.wacz")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        lines, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for row in rows:
                    entry, member = _record(row, date)
                    data.write(member)
                    lines.append(f"{entry['url'] or '-'} {date} " + json.dumps(entry | {"offset": at, "length": len(member)}))
                    at += len(member)
                    if at >= package_bytes:
                        break
            package.writestr(INDEX, "\n".join(sorted(lines)))
        return f"{folder}/{path.rpartition('/')[2]}", len(lines)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small_batches(batches, "payload") for row in batch.to_pylist())
        for row in rows:
            # Unlike a generator, a chain that is dropped at a full package leaves ``rows`` open.
            path, n = write_package(chain([row], rows))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
    return write


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write each page as a WARC record into packages under the shared folder.

    Of pages with equal payloads (null: empty) the one with the largest id is stored as a
    response; the others are revisits of it without a payload. Ids are 64-bit integers.
    Rows with the same id and payload become equal records; a row without an id is always
    a response. Returns ``path`` and ``records`` of each package. Only packages listed there
    count: a task that is run again writes anew, and what a lost one left is not listed.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    owners = rows.groupBy(F.sha1("payload").alias("digest")).agg(F.max("id").alias("owner"))
    known = rows.withColumn("digest", F.sha1("payload")).join(owners.hint("merge"), "digest", "left")
    owner = F.when(F.col("id").isNotNull(), F.col("owner"))
    (known.select("id", "url", owner.alias("owner"), "payload")
     .mapInArrow(_writer(f"{folder}/packages", date, package_bytes), "path string, records long")
     .write.parquet(f"{folder}/list"))
    return pages.sparkSession.read.parquet(f"{folder}/list")


def _ranges(entries: list[dict]) -> Iterator[list[dict]]:
    """Index entries in order of place, those of one range request together."""
    group: list[dict] = []
    for entry in sorted(entries, key=lambda e: e["offset"]):
        if group and entry["offset"] + entry["length"] - group[0]["offset"] > RANGE_BYTES:
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _indexed(file: pa.NativeFile, members: dict[str, Member]) -> dict[str, list[dict]]:
    """The index entries of each archive member, from all indexes of the package.

    An entry names its archive in ``filename``, which it may leave out if there is only one.
    """
    archives = {name.rpartition("/")[2]: name for name in members if name.startswith(DATA.partition("/")[0] + "/")}
    found: dict[str, list[dict]] = {}
    for name in members:
        if not name.startswith(INDEX.partition("/")[0] + "/") or not name.endswith((".cdxj", ".cdx", ".gz")):
            continue
        text = file.read_at(members[name].size, stored_at(file, members, name))
        text = gzip.decompress(text) if text[:2] == b"\x1f\x8b" else text
        for line in text.decode().splitlines():
            if line and line[0] != "!":  # not a remark on the index itself
                entry = json.loads(line.split(" ", 2)[2])
                entry |= {"offset": int(entry["offset"]), "length": int(entry["length"])}
                archive = entry.get("filename", "").rpartition("/")[2] or next(iter(archives))
                found.setdefault(archives[archive], []).append(entry)
    return found


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"),
            "payload_bytes": int(told["Content-Length"]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
            "payload": None if revisit else payload}


RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                     ("payload", pa.binary())])


def _read_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        store, path = fs.FileSystem.from_uri(uri)
        with store.open_input_file(path) as file:
            members = package_members(file)
            for name, entries in _indexed(file, members).items():
                start = stored_at(file, members, name)
                for group in _ranges(entries):
                    first, last = group[0], group[-1]
                    span = file.read_at(last["offset"] + last["length"] - first["offset"], start + first["offset"])
                    places = [e["offset"] - first["offset"] for e in group]
                    yield pa.RecordBatch.from_pylist([_parsed(gzip.decompress(span[a:a + e["length"]]))
                                                      for a, e in zip(places, group, strict=True)], RECORDS)


def read_archives(packages: DataFrame) -> DataFrame:
    """All indexed records of the packages whose URIs are in the column ``path``.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in base32, both of the full payload), ``refers_to`` (of a
    revisit) and ``payload`` (null for a revisit). An empty list gives no rows.
    """
    n = max(1, packages.count())
    return packages.select("path").repartition(n, "path").mapInArrow(
        _read_packages, "record_id string, record_type string, target_uri string, payload_bytes long, "
                        "payload_digest string, refers_to string, payload binary")
