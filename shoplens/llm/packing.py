"""Packing tokenized documents into training sequences of a fixed length.

Documents become pieces of at most one sequence; pieces are packed by best-fit decreasing
in groups, one Spark task each. A lower bound from dual feasible functions certifies a
group whose number of sequences cannot be beaten. Groups with a gap to their bound exchange
the documents of their partly filled sequences, certified ones those of their emptiest
sequence, and these are packed anew in fewer groups, as long as that saves sequences.
"""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tokens import TextEncoder
from shoplens.llm.words import small_batches
from shoplens.session import new_run_dir

# Pieces packed by one task, a few megabytes of lengths and places; under 2**19, because
# sequence numbers leave 20 bits to each group.
GROUP_PIECES = 50_000


def _encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker process, kept for the tasks that it runs later."""
    kept = sys.modules.setdefault("_text_encoders", types.ModuleType("_text_encoders"))
    if tokenizer_file not in kept.__dict__:
        kept.__dict__[tokenizer_file] = TextEncoder(tokenizer_file)
    return kept.__dict__[tokenizer_file]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``size``.

    Only longer documents are cut; their last piece may be shorter. Returns ``id_col``,
    ``piece`` (from 0), ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and, with
    ``keep_ids``, those numbers as binary ``ids``. A null or empty text gives one piece
    holding ``end_id``; repeated rows are repeated; other columns are left out.
    ``tokenizer_file`` must be readable on every executor.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.BinaryType())] if keep_ids else [])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        closing = np.array([end_id], "<u4")
        for batch in small_batches(batches, "_text", 4 << 20):
            row, piece, start, length, crc, kept = [], [], [], [], [], []
            for i, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.concatenate([ids.astype("<u4", copy=False), closing])
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size].tobytes()
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(part)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                       *([pa.array(kept, pa.binary())] if keep_ids else [])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(cut, schema)


def sequences_needed(counts: np.ndarray) -> int:
    """A lower bound on the sequences for ``counts[n]`` pieces of each length n.

    For every threshold e up to half a sequence, the dual feasible function that rounds
    pieces longer than size - e up to a whole sequence, drops those shorter than e and
    keeps the rest bounds the count; the largest of these bounds holds.
    """
    size = len(counts) - 1
    lengths = np.arange(size + 1)
    total = np.concatenate([[0], np.cumsum(counts * lengths)])
    many = np.concatenate([[0], np.cumsum(counts)])
    e = np.arange(0, size // 2 + 1)
    long_ones = many[size + 1] - many[size - e + 1]
    between = total[size - e + 1] - total[e]
    return int(np.max(long_ones + -(-between // size)))


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset, and the room left in each sequence."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit n is set while a sequence has exactly n places left
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = some >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            s = with_room[left].pop()
            if not with_room[left]:
                some ^= 1 << left
        else:
            s, left = len(room), size
            room.append(size)
        sequence[i], offset[i] = s, size - left
        room[s] = left - n
        if left > n:
            with_room[left - n].append(s)
            some |= 1 << (left - n)
    return sequence, offset, np.array(room, np.int64)


def _pack_group(size: int, first_id: int):
    """Packs one group; marks the pieces that it would exchange."""
    def pack_one(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(np.int64)
        sequence, offset, room = best_fit_decreasing(lengths, size)
        gap = len(room) - sequences_needed(np.bincount(lengths, minlength=size + 1))
        open_ones = room > 0 if gap else (room == room.max()) & (room > 0)
        number = first_id + (table.column("_group")[0].as_py() << 20) + sequence
        for name, values in (("sequence_id", number), ("offset", offset), ("_open", open_ones[sequence])):
            at = table.schema.get_field_index(name)
            table = table.set_column(at, table.schema.field(at), pa.array(values))
        return table
    return pack_one


def pack(pieces: DataFrame, size: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Put pieces into as few sequences of ``size`` tokens as the rounds can reach.

    ``pieces`` needs a column ``length`` from 1 to ``size``; its other columns stay as they
    are. Adds ``sequence_id`` (distinct numbers) and ``offset`` (place in the sequence,
    without gaps from 0). Each round's result is written to the shared folder, so a lost
    executor costs one round. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "packing")
    columns = [*pieces.columns, "sequence_id", "offset"]
    left = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), F.lit(True).alias("_open"),
                         F.lit(0).cast("long").alias("_group"))
    schema = left.schema
    left.write.parquet(f"{folder}/round=0")
    left = spark.read.schema(schema).parquet(f"{folder}/round=0")
    done, sequences, turn = [], None, 0
    while rows := left.count():
        turn += 1
        groups = -(-rows // group_pieces)
        keyed = left.withColumn("_group", F.floor(F.rand(turn) * groups))
        path = f"{folder}/round={turn}"
        (keyed.groupBy("_group").applyInArrow(_pack_group(size, turn << 44), schema)
         .write.parquet(path))
        packed = spark.read.schema(schema).parquet(path)
        count = packed.agg(F.countDistinct("sequence_id"),
                           F.countDistinct(F.when(F.col("_open"), F.col("sequence_id")))).first()
        if sequences is not None and count[0] >= sequences:
            done.append(left)  # the earlier places need no more sequences
            break
        if groups == 1:
            done.append(packed)
            break
        sequences = count[1]
        done.append(packed.filter(~F.col("_open")))
        left = packed.filter("_open")
    result = left if not done else done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(*columns)


def pack_ids(pieces: DataFrame, size: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The same as ``pack`` for pieces that hold their token ids.

    The pieces are written once to the shared folder; only their lengths go through the
    rounds, and each piece then gets its place.
    """
    spark = pieces.sparkSession
    path = f"{new_run_dir(spark, 'pieces')}/pieces"
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    places = pack(stored.select("_piece", "length"), size, group_pieces).drop("length")
    return stored.join(places.hint("merge"), "_piece").select(*pieces.columns, "sequence_id", "offset")
