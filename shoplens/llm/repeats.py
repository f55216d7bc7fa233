"""Removal of passages that occur more than once in a collection.

Every window of a fixed number of words has a Rabin-Karp hash. Documents are dealt into
blocks and hashes into buckets: a block sends each bucket its distinct hashes, the bucket
answers which of them another block holds too, and the block, which knows its own
repetitions, merges repeated windows into maximal intervals. A window that a third of all
documents hold costs one hash per block, and an answer costs one bit per hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, small_batches, split_words, window_hashes

# Text that a task holds at a time.
BLOCK_BYTES = 32 << 20
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows that lie in one text, and their first words."""
    rolling = window_hashes(words.hashes(), size)
    steps = np.zeros(len(rolling) + 1, np.int64)
    # A window may begin at any word of a text but its last size - 1.
    begin, end = words.first[:-1], np.maximum(words.first[:-1], words.first[1:] - size + 1)
    np.add.at(steps, begin[end > begin], 1)
    np.add.at(steps, end[end > begin], -1)
    at = np.flatnonzero(np.cumsum(steps)[:-1] > 0)
    return rolling[at], at


def _block_hashes(table: pa.Table, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64)] + [
        _windows(split_words(b.column("text")), size)[0] for b in small_batches(table.to_batches(), "text")])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; in order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _ask(size: int, buckets: int):
    """One row for each bucket that holds hashes of the block."""
    def ask(table: pa.Table) -> pa.Table:
        hashes = np.unique(_block_hashes(table, size))
        cuts = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "bucket": pa.array(filled, pa.int64()),
            "block": pa.array(np.full(len(filled), table.column("block")[0].as_py() if len(table) else 0), pa.int64()),
            "hashes": pa.array([hashes[cuts[b]:cuts[b + 1]].tobytes() for b in filled], pa.binary())})
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For each block of a bucket, a bit per hash: whether another block has it too."""
    asked = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("hashes")]
    everything = np.sort(np.concatenate(asked))
    repeated = np.unique(everything[1:][everything[1:] == everything[:-1]])
    bits = []
    for hashes in asked:
        at = np.minimum(np.searchsorted(repeated, hashes), max(0, len(repeated) - 1))
        found = repeated[at] == hashes if len(repeated) else np.zeros(len(hashes), bool)
        bits.append(np.packbits(found).tobytes())
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "bits": pa.array(bits, pa.binary())})


def _covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words the windows beginning at ``starts`` cover."""
    begin = np.bincount(starts, minlength=n_words + 1)
    end = np.bincount(starts + size, minlength=n_words + 1)
    return np.cumsum(begin - end)[:n_words] > 0


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    start, length = words.start[keep], (words.end - words.start)[keep]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    room = length + ~last
    after = np.cumsum(room)
    source = np.repeat(start - after + room, room) + np.arange(int(room.sum()))
    out = np.append(words.data, np.uint8(32))[source]
    out[(after - 1)[~last]] = 32
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, room, len(words.first) - 1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def _remove(size: int, buckets: int):
    """Apply the answers to the texts of a block."""
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, count = np.unique(_block_hashes(table, size), return_counts=True)
        repeated = count > 1
        cuts = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("bits"), strict=True):
            a, b = cuts[bucket], cuts[bucket + 1]
            repeated[a:b] |= np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=b - a).astype(bool)
        repeated = hashes[repeated]
        done = [pa.table({"id": table.column("id").slice(0, 0), "n_words": pa.array([], pa.int64()),
                          "spans": pa.array([], SPANS), "kept_text": pa.array([], pa.string())})]
        for batch in small_batches(table.to_batches(), "text"):
            words = split_words(batch.column("text"))
            own, at = _windows(words, size)
            place = np.minimum(np.searchsorted(repeated, own), max(0, len(repeated) - 1))
            starts = at[repeated[place] == own] if len(repeated) else at[:0]
            gone = _covered(starts, size, len(words.start))
            # Intervals end with their text.
            edge = np.zeros(len(gone) + 1, bool)
            edge[words.first] = True
            begin = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
            end = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
            per_text = np.searchsorted(begin, words.first)
            base = np.repeat(words.first[:-1], np.diff(per_text))
            spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["start", "end"])
            done.append(pa.table({
                "id": batch.column("id"), "n_words": pa.array(np.diff(words.first)),
                "spans": pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), spans),
                "kept_text": _joined(words, ~gone)}))
        return pa.concat_tables(done)
    return remove


def _blocks(texts: DataFrame) -> int:
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_BYTES))


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    blocks: int | None = None) -> DataFrame:
    """Remove each word that lies in a window of words found more than once.

    A window is ``window`` consecutive words of one text; it counts as repeated when the same
    words in the same order begin anywhere else, in that text included. Windows are judged on
    the texts as they come, so every copy of a passage goes. Two different windows are taken
    for equal only if their 64-bit hashes agree.

    Returns per document: ``id_col``, ``n_words``, ``spans`` (the removed intervals of words,
    as long as possible) and ``kept_text`` (the other words joined by one space). A null text
    has no words. Repeated rows repeat each other's windows; other columns are left out.
    Documents are dealt into ``blocks`` by id: unless given, as many as keep a block near
    ``BLOCK_BYTES`` of text, and at least one for each of the session's shuffle partitions.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n = blocks or _blocks(texts)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", F.substring("text", 1, 64)), F.lit(n)))
    kind = dict(texts.dtypes)["id"]
    answers = (texts.groupBy("block").applyInArrow(_ask(window, n), "bucket long, block long, hashes binary")
               .groupBy("bucket").applyInArrow(_answer, "block long, bucket long, bits binary"))
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_remove(window, n), f"id {kind}, n_words long, spans array<struct<start:long,end:long>>, "
                                              "kept_text string")
            .withColumnRenamed("id", id_col))
