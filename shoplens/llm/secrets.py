"""Secret scans with SQL functions alone: known forms, then strings of high entropy.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal
runs. Beyond these, every long run of one character class is a candidate: a window slides
over it while the counts of its characters are kept up to date, and the run is a secret if
the Shannon entropy of any window reaches the class's threshold. Runs that match an
allow-list, or overlap a known form, are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20


class CharacterClass(NamedTuple):
    """Characters that make a candidate run, and the entropy in bits of a secret one."""

    characters: str
    pattern: str
    bits: float


DIGITS, UPPER, LOWER, JOINTS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "+/_-"
# The fewer characters a class has, the lower is the entropy of its random strings: about 1
# in 100 random strings of 20 characters stays below these bits (3 in 100 hexadecimal ones,
# for the sake of plain numbers), and fewer longer ones. Wide classes come first, so that
# they take a secret whole where a narrower one would see only a part.
CLASSES = (
    CharacterClass(UPPER + LOWER + DIGITS + JOINTS,
                   r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
                   r"[A-Za-z0-9+/_-]{20,}", 3.64),
    # Names and paths joined from words and numbers: only those that no words would give.
    CharacterClass(UPPER + LOWER + DIGITS + JOINTS, r"[A-Za-z0-9+/_-]{20,}", 3.9),
    CharacterClass(DIGITS + "ABCDEFabcdef", r"(?<![A-Za-z0-9])(?:[0-9A-F]{20,}|[0-9a-f]{20,})(?![A-Za-z0-9])", 3.0),
    CharacterClass(LOWER + DIGITS, r"(?<![A-Za-z0-9])[a-z0-9]{20,}(?![A-Za-z0-9])", 3.4),
    CharacterClass(UPPER + DIGITS, r"(?<![A-Za-z0-9])[A-Z0-9]{20,}(?![A-Za-z0-9])", 3.3),
)
# Runs that are no secrets: only letters and joints (words, paths), and UUIDs.
ALLOWED = (r"^[A-Za-z/_+-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")


def _located(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches from left to right, those whose ``group`` has at
    least ``least`` characters; positions count characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,match:string>>")

    def add(found: Column, step: Column) -> Column:
        start = found["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        step["whole"].alias("match"))
        return F.struct(end.alias("at"), F.when(F.length(step["part"]) >= least, F.concat(found["spans"], F.array(span)))
                        .otherwise(found["spans"]).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _is_random(run: Column, characters: str, bits: float) -> Column:
    """Whether the Shannon entropy of any window of the run reaches ``bits``.

    The run becomes an array of character numbers once, so each step of the window costs the
    same wherever it is. Nothing is computed after the first window that reaches the threshold.
    """
    enough = lambda total: F.lit(math.log2(WINDOW)) - total / WINDOW >= bits

    def slid(codes: Column) -> Column:
        counts = F.transform(F.array(*map(F.lit, range(len(characters)))),
                             lambda c: F.size(F.filter(F.slice(codes, 1, WINDOW), lambda x: x == c)))
        total = F.aggregate(counts, F.lit(0.0), lambda s, c: s + _weight(c))
        first = F.struct(counts.alias("counts"), total.alias("total"), F.lit(False).alias("random"))

        def slide(now: Column, at: Column) -> Column:
            out, new = F.get(codes, at - 1), F.get(codes, at - 1 + WINDOW)
            c_out, c_new = F.get(now["counts"], out), F.get(now["counts"], new)
            moved = now["total"] - _weight(c_out) + _weight(c_out - 1) - _weight(c_new) + _weight(c_new + 1)
            counts = F.transform(now["counts"], lambda c, i: c + (i == new).cast("int") - (i == out).cast("int"))
            known = now["random"] | enough(now["total"])
            same = known | (out == new)
            return F.struct(F.when(same, now["counts"]).otherwise(counts).alias("counts"),
                            F.when(same, now["total"]).otherwise(moved).alias("total"), known.alias("random"))

        moves = F.filter(F.sequence(F.lit(0), F.size(codes) - WINDOW), lambda i: i > 0)
        return F.aggregate(moves, first, slide, lambda x: x["random"] | enough(x["total"]))

    letters = F.split(run, "", F.length(run))
    codes = F.transform(letters, lambda c: F.instr(F.lit(characters), c) - 1)
    return F.element_at(F.transform(F.array(codes), slid), 1)


def _random_runs(text: Column, known: Column, kind: CharacterClass, allowed: Sequence[str]) -> Column:
    """Runs of the class with high entropy, neither allowed nor overlapping known spans."""
    def is_secret(run: Column) -> Column:
        fine = F.lit(False)
        for pattern in allowed:
            fine = fine | run["match"].rlike(pattern)
        taken = F.exists(known, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
        return F.when(fine | taken, False).otherwise(_is_random(run["match"], kind.characters, kind.bits))

    return F.filter(_located(text, kind.pattern, "entropy"), is_secret)


def _with_random_runs(text: Column, known: Column, kind: CharacterClass, allowed: Sequence[str]) -> Column:
    """The known spans, used twice but computed once as an element of an array, and the new ones."""
    return F.element_at(F.transform(F.array(known), lambda k: F.concat(k, _random_runs(text, k, kind, allowed))), 1)


def secret_spans(text: Column, classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets of a text as an array of (start, end, kind), in order of start.

    Positions count characters from 0, ``end`` excluded. Spans of kind ``entropy`` overlap
    no others; those of known forms may overlap one another. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(_located(text, ASSIGNMENT, "assign", group=2, least=6),
                     _located(text, ACCESS_KEY, "access"), _located(text, HEX_RUN, "hex"))
    for kind in classes:
        known = _with_random_runs(text, known, kind, allowed)
    names = F.array(*map(F.lit, KINDS))
    return F.transform(F.array_sort(known), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind")))


def find_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add the column ``out`` with the secrets of each text; see ``secret_spans``.

    A column of that name is replaced; all others stay. Spark computes the spans once per row.
    """
    return docs.withColumn(out, secret_spans(F.col(text_col)))


def without_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows with each secret in the text replaced by ``mask``.

    Overlapping secrets are replaced by one mask. Null texts stay null.
    """
    found = find_secrets(docs, text_col, "_secrets")
    text = F.col(text_col)
    none = F.array().cast("array<struct<start:int,end:int>>")

    def joined(done: Column, s: Column) -> Column:
        span = lambda start: F.array(F.struct(start.alias("start"), s["end"].alias("end")))
        last = F.element_at(done, -1)
        wider = F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end")))
        return F.when(F.size(done) == 0, span(s["start"])).when(
            s["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), wider)).otherwise(
            F.concat(done, span(s["start"])))

    masked = F.aggregate("_secrets", none, joined)
    starts = F.concat(F.array(F.lit(0)), F.transform("_masked", lambda s: s["end"]))
    ends = F.concat(F.transform("_masked", lambda s: s["start"]), F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start))
    clean = F.when(F.size("_masked") > 0, F.array_join(kept, mask)).otherwise(text)
    return found.withColumn("_masked", masked).withColumn(text_col, clean).select(*docs.columns)
