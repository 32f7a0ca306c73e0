"""Removing passages that an earlier document already has.

A passage is a run of ``WINDOW`` words or more. Every text is cut into consecutive
blocks of ``BLOCK`` words, and every rolling window of ``BLOCK`` words is looked up among
the blocks of all texts: a window of 13 words always holds a whole block of 7 of any
text that repeats it, so no repeat is missed. Around the hits, repeats are extended
word by word: each ``WINDOW`` that holds a hit is compared with those of the other
texts, and consecutive matches join into maximal repeats.

Documents are handled in groups. A group sends each distinct hash once to the task
that owns its range, and gets back one bit for it, so a passage found in a third of
all documents costs no more per group than a rare one and no pairs are formed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 13
BLOCK = 7
# Text bytes handled together: a group of documents, and the range of hashes of one task.
GROUP_BYTES = 8_000_000
RANGE_BYTES = 24_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPACES = " \t\n\v\f\r"
WORD_AND_SPACE = re.compile(f"[^{SPACES}]+[{SPACES}]*")

SENT = "range int, grp int, step int, hashes binary, extra binary"
ANSWER = "grp int, range int, step int, bits binary"


class _Texts:
    """Words of a group's documents and the hashes of their windows."""

    def __init__(self, texts: list[str | None], ids: list[int | None]):
        self.words = [(t or "").encode().split() for t in texts]
        self.counts = np.array([len(w) for w in self.words], dtype=np.int64)
        flat = np.array([w for words in self.words for w in words] + [b""], dtype=object)[:-1]
        self.hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
        self.document = np.repeat(np.arange(len(texts)), self.counts)
        self.place = np.arange(len(flat)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        # A document without an id counts as later than all others.
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in ids], dtype=np.int64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of ``size`` words that lies in one document, and its hash."""
        starts = np.flatnonzero(self.place + size <= self.counts[self.document])
        rolled = np.zeros(len(starts), dtype=np.uint64)
        for k in range(size):
            rolled = rolled * MULTIPLIER + self.hashes[starts + k]
        rolled ^= rolled >> np.uint64(31)
        return starts, rolled * np.uint64(0xBF58476D1CE4E5B9)


class _Anchors:
    """Distinct hashes of a group's block-sized windows, in order, and where each window's hash is among them."""

    def __init__(self, texts: _Texts):
        self.starts, hashes = texts.windows(BLOCK)
        self.distinct, self.which = np.unique(hashes, return_inverse=True)
        document = texts.document[self.starts]
        first = np.full(len(self.distinct), len(texts.ids))
        last = np.full(len(self.distinct), -1)
        np.minimum.at(first, self.which, document)
        np.maximum.at(last, self.which, document)
        block = np.zeros(len(self.distinct), dtype=bool)
        block[self.which[texts.place[self.starts] % BLOCK == 0]] = True
        self.flags = (first < last).astype(np.uint8) | block.astype(np.uint8) << 1


class _Candidates:
    """Windows of full size around the anchors that were found elsewhere: distinct hashes and each one's least document."""

    def __init__(self, texts: _Texts, anchors: _Anchors, found: np.ndarray):
        hit = np.zeros(len(texts.hashes) + WINDOW, dtype=np.int64)
        hit[anchors.starts[found[anchors.which]]] = 1
        before = np.concatenate([[0], np.cumsum(hit)])
        starts, hashes = texts.windows(WINDOW)
        near = before[starts + WINDOW - BLOCK + 1] > before[starts]
        self.starts = starts[near]
        self.distinct, self.which = np.unique(hashes[near], return_inverse=True)
        self.own = texts.ids[texts.document[self.starts]]
        self.least = np.full(len(self.distinct), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.which, self.own)


def _send(group: int, step: int, hashes: np.ndarray, extra: np.ndarray, ranges: int, width: int) -> pa.Table:
    """Cut sorted 64-bit hashes by range; ``width`` says how many bytes of each are sent."""
    owner = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(ranges + 1))
    sent = (hashes >> np.uint64(24)).astype(np.uint32) if width == 4 else hashes
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "range": pa.array(full, pa.int32()),
            "grp": pa.array([group] * len(full), pa.int32()),
            "step": pa.array([step] * len(full), pa.int32()),
            "hashes": pa.array([sent[cuts[r] : cuts[r + 1]].tobytes() for r in full], pa.binary()),
            "extra": pa.array([extra[cuts[r] : cuts[r + 1]].tobytes() for r in full], pa.binary()),
        }
    )


def _bits(answers: pa.Table, step: int, size: int) -> np.ndarray:
    """The answers to one step's hashes in the order they were sent."""
    rows = sorted((r["range"], r["bits"]) for r in answers.select(["range", "step", "bits"]).to_pylist() if r["step"] == step)
    parts = [np.frombuffer(bits, dtype=np.uint8) for _, bits in rows]
    return (np.concatenate(parts) if parts else np.zeros(size, np.uint8)).astype(bool)


def _answer(sent: pa.Table) -> pa.Table:
    """For one range of hashes: which anchors are a block and in several documents, or which windows an earlier document has."""
    rows = sent.sort_by("grp").to_pylist()
    step = rows[0]["step"]
    hashes = np.concatenate([np.frombuffer(r["hashes"], dtype=np.uint32 if step == 0 else np.uint64) for r in rows])
    distinct, which = np.unique(hashes, return_inverse=True)
    if step == 0:
        flags = np.concatenate([np.frombuffer(r["extra"], dtype=np.uint8) for r in rows])
        several = np.bincount(which, 1 + (flags & 1)) > 1
        block = np.bincount(which, flags >> 1) > 0
        yes = (several & block)[which]
    else:
        least = np.concatenate([np.frombuffer(r["extra"], dtype=np.int64) for r in rows])
        overall = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(overall, which, least)
        yes = overall[which] < least
    sizes = [len(r["hashes"]) // (4 if step == 0 else 8) for r in rows]
    bits = [part.astype(np.uint8).tobytes() for part in np.split(yes, np.cumsum(sizes)[:-1])]
    return pa.table(
        {
            "grp": pa.array([r["grp"] for r in rows], pa.int32()),
            "range": pa.array([r["range"] for r in rows], pa.int32()),
            "step": pa.array([step] * len(rows), pa.int32()),
            "bits": pa.array(bits, pa.binary()),
        }
    )


def words_left(text: str | None, stays: np.ndarray) -> str:
    """The words of ``text`` that stay, each with the white space after it; a text that loses none is unchanged."""
    if text is None or stays.all():
        return text or ""
    kept = [word for word, s in zip(WORD_AND_SPACE.findall(text), stays.tolist()) if s]
    return "".join(kept).rstrip(SPACES)


def remove_repeats(docs: DataFrame, keep: list[str] | None = None, keep_spaces: bool = False) -> DataFrame:
    """Take from every text the words that lie in a passage which a document with a smaller doc_id also has.

    Returns the input columns (or ``keep`` of them) with ``text`` as the words left,
    joined by single spaces or, with ``keep_spaces``, by the white space of the text, and ``n_words`` and ``n_removed``. Passages are judged on
    the texts as they came. A NULL text has no words. Rows with equal doc_id take
    nothing from each other; a row without one counts as the last.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_removed", "_group")]
    columns = list(dict.fromkeys([*kept, "doc_id", "text"]))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, ranges = int(size // GROUP_BYTES + 1), int(size // RANGE_BYTES + 1)
    grouped = docs.select(*columns, F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("_group"))

    def texts_of(group: pa.Table) -> _Texts:
        return _Texts(group.column("text").to_pylist(), group.column("doc_id").to_pylist())

    def anchors(group: pa.Table) -> pa.Table:
        found = _Anchors(texts_of(group))
        return _send(group.column("_group")[0].as_py(), 0, found.distinct, found.flags, ranges, 4)

    def candidates(group: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(group)
        own = _Anchors(texts)
        found = _Candidates(texts, own, _bits(answers, 0, len(own.distinct)))
        number = group.column("_group")[0].as_py() if group.num_rows else 0
        return _send(number, 1, found.distinct, found.least, ranges, 8)

    schema = T.StructType(
        [docs.schema[c] for c in kept] + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(group)
        own = _Anchors(texts)
        found = _Candidates(texts, own, _bits(answers, 0, len(own.distinct)))
        earlier = _bits(answers, 1, len(found.distinct))[found.which] | (found.least[found.which] < found.own)
        change = np.zeros(len(texts.hashes) + 1, dtype=np.int64)
        np.add.at(change, found.starts[earlier], 1)
        np.add.at(change, found.starts[earlier] + WINDOW, -1)
        stays = np.cumsum(change)[:-1] == 0
        left, removed = [], []
        originals = group.column("text").to_pylist() if keep_spaces else texts.words
        for original, words, own_stay in zip(originals, texts.words, np.split(stays, np.cumsum(texts.counts)[:-1])):
            removed.append(int(len(words) - own_stay.sum()))
            if keep_spaces:
                left.append(words_left(original, own_stay))
                continue
            left.append(b" ".join([w for w, s in zip(words, own_stay.tolist()) if s] if removed[-1] else words).decode())
        out = {c: group.column(c) for c in kept} | {"n_words": pa.array(texts.counts), "n_removed": pa.array(removed, pa.int64())}
        if "text" in out:
            out["text"] = pa.array(left, pa.string())
        return pa.table({c: out[c] for c in schema.fieldNames()})

    def ask(step: Callable, answers: DataFrame | None) -> DataFrame:
        by_group = grouped.groupBy("_group")
        sent = by_group.applyInArrow(step, SENT) if answers is None else by_group.cogroup(answers.groupBy("grp")).applyInArrow(step, SENT)
        return sent.groupBy("range").applyInArrow(_answer, ANSWER)

    # One plan, so that Spark shuffles the texts once for all three passes over them.
    blocks = ask(anchors, None)
    windows = ask(candidates, blocks)
    return grouped.groupBy("_group").cogroup(blocks.unionByName(windows).groupBy("grp")).applyInArrow(cut, schema)
