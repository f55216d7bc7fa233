"""Benchmark items in training documents, found by latent semantic retrieval.

Documents are read as overlapping passages. Their TF-IDF vectors over the benchmark's words
are reduced by a randomised singular value decomposition, computed from one sketch that the
tasks sum up. In the reduced space every passage is compared with every item; pairs with a
high cosine are candidates. The space holds an item much shorter or longer than a passage
badly, so every place where enough of an item's rarest words stand together is a candidate
too: a text without them lacks more of the item than any leak may. The longest common
subsequence of words then tells a leak from a likeness: a long one is a copy, a shorter one
is a paraphrase if the item's answer is there too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import by_small_batches, letter_words, small_batches
from shoplens.session import new_run_dir

# A passage is two halves; each half also begins with its predecessor's second half.
HALF = 20
RANK = 160
# Words in a larger share of half passages say little and are left out of the space, but for
# each item's rarest ones.
COMMON, OWN_WORDS = 0.003, 8
COSINE = 0.5
COPY, PARAPHRASE, ANSWER = 0.75, 0.6, 0.6
# Anchors are found within a stretch of this many times the item's words.
STRETCH = 1.5
# Items are held by every task, so a benchmark with more text than this is searched in parts.
PART_BYTES = 8 << 20
# Feature rows of a sketch that travel together, and partial sums added up first.
ROWS, PARTIAL = 512, 64


class Item(NamedTuple):
    """A benchmark item: its words' hashes, and the bits of its words in LCS steps."""

    id: int
    words: np.ndarray
    bits: dict[int, int]
    answer: frozenset[int]
    telling: frozenset[int] = frozenset()


class Anchors(NamedTuple):
    """The rarest words of each item, by word: ``words[i]`` has the rows ``first[i]`` up to
    ``first[i + 1]`` of ``item`` and ``times``, how often the item has the word. Each leak
    holds words that the item has ``need`` times in all."""

    words: np.ndarray
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    need: np.ndarray
    stretch: np.ndarray


class Space(NamedTuple):
    """Benchmark words (sorted hashes), their latent vectors and those of the items."""

    words: np.ndarray
    vectors: np.ndarray
    items: np.ndarray
    anchors: Anchors


def _item_rows(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> DataFrame:
    """``id``, ``text`` and ``answer`` of the items; without ``answer_col`` their last sentence is the answer."""
    answer = F.col(answer_col) if answer_col else F.element_at(F.split(F.rtrim(text_col), r"[.?!:\n]\s+"), -1)
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), answer.alias("answer"))
    return rows.dropna(subset=["id", "text"]).distinct()


def _items(rows: DataFrame) -> list[Item]:
    """The items in the driver's memory; those without words are left out."""
    table = rows.toArrow()
    texts, answers = (letter_words(table.column(c).combine_chunks()) for c in ("text", "answer"))
    hashes, answer_hashes = texts.hashes(), answers.hashes()
    out = []
    for i, number in enumerate(table.column("id").to_pylist()):
        words = hashes[texts.first[i]:texts.first[i + 1]]
        bits: dict[int, int] = {}
        for k, word in enumerate(words.tolist()):
            bits[word] = bits.get(word, 0) | 1 << k
        if len(words):
            out.append(Item(number, words, bits, frozenset(answer_hashes[answers.first[i]:answers.first[i + 1]].tolist())))
    return out


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and their places there."""
    low = np.uint64((1 << 20) - 1)
    some = np.zeros(1 << 20, bool)
    some[vocabulary & low] = True
    maybe = np.flatnonzero(some[hashes & low])
    place = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    there = vocabulary[place] == hashes[maybe]
    return maybe[there], place[there]


def _halves(texts: pa.Array, vocabulary: np.ndarray):
    """The words of a batch dealt into half passages.

    Returns all word hashes, each text's first half, each text's first word, and of the
    words in the vocabulary their place there and their half.
    """
    words = letter_words(texts)
    hashes = words.hashes()
    n = np.diff(words.first)
    first_half = np.concatenate([[0], np.cumsum(-(-n // HALF))])
    known, place = _known(hashes, vocabulary)
    owner = np.repeat(np.arange(len(n)), n)[known]
    half = first_half[owner] + (known - words.first[owner]) // HALF
    return hashes, first_half, words.first, place, half


def _sums(rows: np.ndarray, half: np.ndarray, n: int) -> np.ndarray:
    """The rows added up by half; halves are in order."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(half):
        begin = np.flatnonzero(np.append(True, half[1:] != half[:-1]))
        out[half[begin]] = np.add.reduceat(rows, begin, axis=0)
    return out


def _passages(halves: np.ndarray, first_half: np.ndarray) -> np.ndarray:
    """Each half plus the next one of its text."""
    out = halves.copy()
    out[:-1] += halves[1:]
    last = first_half[1:][np.diff(first_half) > 0] - 1
    out[last] = halves[last]
    return out


def _frequencies(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in small_batches(batches, "text"):
            _, first_half, _, place, half = _halves(batch.column(0), vocabulary)
            pairs = np.unique(half * len(vocabulary) + place)
            found += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            total += int(first_half[-1])
        yield pa.RecordBatch.from_pydict({"place": np.append(np.arange(len(vocabulary)), -1), "found": np.append(found, total)})
    return count


def _sketch(vocabulary: np.ndarray, weight: np.ndarray, random: np.ndarray):
    """Each task's part of A'A times a random matrix, for its passages A."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = random * weight[:, None]
        total = np.zeros(random.shape)
        for batch in small_batches(batches, "text"):
            _, first_half, _, place, half = _halves(batch.column(0), vocabulary)
            if not len(place):
                continue
            passages = _passages(_sums(weighted[place], half, int(first_half[-1])), first_half)
            # A word counts in the passage of its own half and in the one before.
            before = np.zeros_like(passages)
            before[1:] = passages[:-1]
            before[first_half[:-1][np.diff(first_half) > 0]] = 0
            passages += before
            order = np.argsort(place, kind="stable")
            begin = np.flatnonzero(np.append(True, np.diff(place[order]) > 0))
            total[place[order][begin]] += np.add.reduceat(passages[half[order]], begin, axis=0)
        total *= weight[:, None]
        # The same for every attempt of a task, so that a repeated one replaces its first output.
        part = TaskContext.get().partitionId() % PARTIAL
        for i in range(0, len(total), ROWS):
            yield pa.RecordBatch.from_pydict({"rows": [i], "part": [part], "sums": [total[i:i + ROWS].tobytes()]})
    return multiply


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in table.column("sums"))
    return pa.table({"rows": table.column("rows").slice(0, 1), "part": pa.array([0], pa.int64()), "sums": pa.array([total.tobytes()])})


def _anchors(items: list[Item], vocabulary: np.ndarray, found: np.ndarray) -> Anchors:
    """Anchors of all items; ``found`` tells how common each word of the vocabulary is."""
    words, times, need = [], [], []
    for item in items:
        own, count = np.unique(np.searchsorted(vocabulary, item.words), return_counts=True)
        rarest = np.argsort(found[own], kind="stable")
        n = len(item.words)
        may_lack = n - math.ceil(PARAPHRASE * n - 1e-9)
        total = np.cumsum(count[rarest])
        last = min(int(np.searchsorted(total, may_lack + 1 + n // 5)), len(total) - 1)
        words.append(own[rarest[:last + 1]])
        times.append(count[rarest[:last + 1]])
        need.append(total[last] - may_lack)
    item = np.repeat(np.arange(len(items)), [len(w) for w in words])
    word = np.concatenate(words)
    order = np.argsort(word, kind="stable")
    distinct, first = np.unique(word[order], return_index=True)
    stretch = np.array([math.ceil(STRETCH * len(i.words)) for i in items])
    return Anchors(vocabulary[distinct], np.append(first, len(word)), item[order], np.concatenate(times)[order],
                   np.array(need), stretch)


def latent_space(texts: DataFrame, items: list[Item], rank: int = RANK) -> Space:
    """Fit the latent space on all passages of the column ``text``."""
    vocabulary = np.unique(np.concatenate([i.words for i in items]))
    counts = (texts.mapInArrow(_frequencies(vocabulary), "place long, found long")
              .groupBy("place").agg(F.sum("found").alias("found")).toPandas().set_index("place")["found"])
    found = counts.reindex(np.arange(len(vocabulary)), fill_value=0).to_numpy()
    anchors = _anchors(items, vocabulary, found)
    telling = found <= COMMON * counts.get(-1, 0)
    for item in items:
        own = np.searchsorted(vocabulary, np.unique(item.words))
        telling[own[np.argsort(found[own], kind="stable")[:OWN_WORDS]]] = True
    vocabulary, found = vocabulary[telling], found[telling]
    weight = np.log((counts.get(-1, 0) + 2) / (found + 1)).astype(np.float32)
    width = min(rank + 16, len(vocabulary))
    random = np.random.default_rng(5).standard_normal((len(vocabulary), width)).astype(np.float32)
    form = "rows long, part long, sums binary"
    parts = (texts.mapInArrow(_sketch(vocabulary, weight, random), form)
             .groupBy("rows", "part").applyInArrow(_added, form).groupBy("rows").applyInArrow(_added, form)
             .orderBy("rows").collect())
    vectors = np.zeros((len(vocabulary), 1))
    if parts:
        sketch = np.concatenate([np.frombuffer(p.sums) for p in parts]).reshape(-1, width)
        # Nystroem: the eigenvectors of A'A, the right singular vectors of A, from one product.
        core = random.T.astype(float) @ sketch
        values, turn = np.linalg.eigh((core + core.T) / 2)
        good = values > values[-1] * 1e-9
        left, singular, _ = np.linalg.svd(sketch @ (turn[:, good] / np.sqrt(values[good])), full_matrices=False)
        vectors = left[:, :rank] / singular[:rank]
    vectors = (vectors * weight[:, None]).astype(np.float32)
    places = [np.searchsorted(vocabulary, i.words[np.isin(i.words, vocabulary)]) for i in items]
    return Space(vocabulary, vectors, _unit(np.array([vectors[p].sum(axis=0) for p in places])), anchors)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def common_words(item: Item, words: list[int]) -> int:
    """The length of the longest common subsequence of an item and other words."""
    whole = (1 << len(item.words)) - 1
    row = whole
    for word in words:
        match = row & item.bits.get(word, 0)
        if match:
            row = ((row + match) | (row - match)) & whole
    return len(item.words) - row.bit_count()


def _leak(item: Item, words: list[int]) -> float:
    """The share of the item found in order, if that makes a copy or a paraphrase; else 0."""
    share = common_words(item, words) / len(item.words)
    if share >= COPY or share < PARAPHRASE:
        return share if share >= COPY else 0.0
    there = lambda wanted: len(wanted.intersection(words)) / max(1, len(wanted))
    return share if there(item.answer) >= ANSWER and there(item.telling) >= PARAPHRASE else 0.0


LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("common", pa.float64()), ("cosine", pa.float64())]))


def _anchored(hashes: np.ndarray, first_word: np.ndarray, anchors: Anchors):
    """Where enough anchors of an item stand together: text, first word and item."""
    known, place = _known(hashes, anchors.words)
    many = anchors.first[place + 1] - anchors.first[place]
    row = np.arange(int(many.sum())) + np.repeat(anchors.first[place] - np.cumsum(many) + many, many)
    order = np.argsort(anchors.item[row], kind="stable")
    at, row = np.repeat(known, many)[order], row[order]
    item, text = anchors.item[row], np.searchsorted(first_word, at, "right") - 1
    # Up to the end of the stretch or of the text, in order of item and place.
    end = np.minimum(at + anchors.stretch[item], first_word[text + 1])
    step = len(hashes) + 1
    total = np.concatenate([[0], np.cumsum(anchors.times[row])])
    held = total[np.searchsorted(item * step + at, item * step + end)] - total[:-1]
    enough = np.flatnonzero(held >= anchors.need[item])
    text, at, item = text[enough], at[enough], item[enough]
    # One place stands for those that follow within a third of the stretch.
    part = at // -(-anchors.stretch[item] // 3)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(text) != 0) | (np.diff(part) != 0)
    return text[new], at[new], item[new]


def _search(texts: pa.Array, space: Space, items: list[Item], cosine: float) -> pa.Array:
    """The items that each text holds."""
    hashes, first_half, first_word, place, half = _halves(texts, space.words)
    passages = _unit(_passages(_sums(space.vectors[place], half, int(first_half[-1])), first_half))
    found: list[dict[int, tuple[float, float]]] = [{} for _ in range(len(texts))]

    def compare(text: int, k: int, begin: int, end: int, alike: float) -> None:
        near = hashes[max(first_word[text], begin):min(first_word[text + 1], end)]
        share = _leak(items[k], near.tolist())
        if share:
            best = found[text].get(items[k].id, (0.0, 0.0))
            found[text][items[k].id] = max(best, (share, alike))

    for i in range(0, len(passages), 1024):
        alike = passages[i:i + 1024] @ space.items.T
        for p, k in zip(*np.nonzero(alike >= cosine), strict=True):
            text = int(np.searchsorted(first_half, i + p, "right")) - 1
            # The item may begin before the passage and end after it.
            at, reach = first_word[text] + (i + p - first_half[text]) * HALF, len(items[k].words)
            compare(text, k, at - reach, at + 2 * HALF + reach, float(alike[p, k]))
    for text, at, k in zip(*(x.tolist() for x in _anchored(hashes, first_word, space.anchors)), strict=True):
        reach = int(space.anchors.stretch[k])
        p = first_half[text] + (at - first_word[text]) // HALF
        alike = passages[max(first_half[text], p - 1):p + 1] @ space.items[k]
        compare(text, k, at - reach, at + reach + -(-reach // 3), float(alike.max()))
    return pa.array([[{"item_id": i, "common": s, "cosine": c} for i, (s, c) in sorted(x.items())] for x in found], LEAKS)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", answer_col: str | None = None, cosine: float = COSINE) -> DataFrame:
    """Add ``leaks``, the benchmark items that each document holds, copied or paraphrased.

    Each leak has the ``item_id``, ``common`` (the share of the item's words found in order)
    and the ``cosine``. Without ``answer_col``, an item's last sentence is its answer. Null
    and empty texts and items have no words and never match. All rows and columns stay, but
    for a column named ``leaks``.

    A large benchmark is dealt into parts of at most about ``PART_BYTES`` of text, which are
    searched one after another. Their leaks are stored by text, and equal texts share them.
    """
    rows = _item_rows(benchmark, item_col, item_text_col, answer_col)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    if parts < 2:
        return _with_part_leaks(docs, _items(rows), text_col, cosine)
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "leaks")
    texts = docs.select(F.col(text_col).alias("text"), F.sha2(text_col, 256).alias("_text_key")).filter("text is not null")
    for part in range(parts):
        items = _items(rows.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part))
        found = _with_part_leaks(texts, items, "text", cosine).filter(F.size("leaks") > 0)
        found.select("_text_key", "leaks").write.parquet(f"{folder}/part={part}")
    # Copies of a text have equal leaks: one of them tells for all.
    by_text = spark.read.parquet(folder).groupBy("_text_key", "part").agg(F.first("leaks").alias("leaks"))
    by_text = by_text.groupBy("_text_key").agg(F.array_sort(F.flatten(F.collect_list("leaks"))).alias("leaks"))
    keyed = docs.drop("leaks") if text_col != "leaks" else docs
    keyed = keyed.withColumn("_text_key", F.sha2(text_col, 256))
    return keyed.join(by_text, "_text_key", "left").drop("_text_key").withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(LEAKS_COLUMN)))


LEAKS_COLUMN = "array<struct<item_id:bigint,common:double,cosine:double>>"


def _with_part_leaks(docs: DataFrame, items: list[Item], text_col: str, cosine: float) -> DataFrame:
    """Add the ``leaks`` of items that fit in a task's memory."""
    if not items:
        return docs.withColumn("leaks", F.array().cast(LEAKS_COLUMN))
    space = latent_space(docs.select(F.coalesce(text_col, F.lit("")).alias("text")), items)

    items = [i._replace(telling=frozenset(i.words[np.isin(i.words, space.words)].tolist())) for i in items]

    @F.arrow_udf(LEAKS_COLUMN)
    def search(texts: pa.Array) -> pa.Array:
        return by_small_batches(texts, lambda part: _search(part, space, items, cosine))

    return docs.withColumn("leaks", search(F.col(text_col)))
