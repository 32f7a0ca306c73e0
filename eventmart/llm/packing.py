"""Packing tokenised documents into sequences of fixed length.

Documents are cut only where they are longer than a sequence. What is left is a
bin-packing problem over at most ``SEQUENCE`` different lengths, so it is solved on
the number of pieces per length, however many pieces there are. First a reduction
in the manner of Martello and Toth fixes small sets of pieces that are provably as
good as any other way to fill a sequence; then best-fit, longest first, places the
rest. The plan says, per length, which pieces by rank go to which sequences, and the
executors look it up.
"""

from __future__ import annotations

import functools
import json
import zlib
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from eventmart.llm.batches import with_text_columns
from eventmart.llm.byte_bpe import RARE_SPACE, byte_characters

SEQUENCE = 4096
SEPARATOR = 1
CACHED_WORDS = 400_000
# Pieces of one length that are ranked in one task, on average.
RANKED_TOGETHER = 50_000

Pattern = tuple[tuple[int, int], ...]  # (length, how many) of the pieces in one sequence


class _WordIds:
    """Ids of each white-space separated word, as little-endian 32-bit numbers.

    The tokenizer splits at white space and drops it, so a text's ids are those of its
    words. Words are normalised together, split by the tokenizer's own pattern, and
    each distinct part is merged once. The string of a special token in a text is that token, as
    the tokenizers library has it by default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special) or r"(?!)", regex.I)
        self.characters = dict(enumerate(byte_characters()))
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        words = [text.encode().split() for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.parts.clear()
        new = [w.decode() for w in set().union(*words).difference(self.words)]
        alone = {w for w in new if self.special.search(w) or RARE_SPACE.search(w)}
        for word in alone:
            self._encode(word)
        new = [w for w in new if w not in alone]
        self._learn([w for w in new if w.isascii()], str.lower)
        self._learn([w for w in new if not w.isascii()], self.tokenizer.normalizer.normalize_str)
        return [b"".join(map(self.words.__getitem__, own)) for own in words]

    def _learn(self, words: list[str], normalise: Callable[[str], str]) -> None:
        texts = normalise(" ".join(words)).split(" ") if words else []
        if len(texts) != len(words):  # other white space within a word became a space
            for word in words:
                self._encode(word)
            return
        known = self.parts
        for word, text in zip(words, texts):
            parts = (text,) if text.isalpha() else self.pattern.findall(text)
            self.words[word.encode()] = b"".join([known[p] if p in known else self._merge(p) for p in parts])

    def _encode(self, word: str) -> None:
        """Leave a word to the tokenizer as a whole, as one with a special token's string or a rare space in it."""
        found = self.tokenizer.encode(word, add_special_tokens=False)
        self.words[word.encode()] = np.array(found.ids, dtype="<u4").tobytes()

    def _merge(self, part: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.characters))
        self.parts[part] = ids = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        return ids


@functools.lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def token_pieces(docs: DataFrame, path: str, sequence: int = SEQUENCE, with_ids: bool = True, keep=("doc_id",)) -> DataFrame:
    """One row per piece of each document: its place, length, checksum and (``with_ids``) its ids as 32-bit numbers.

    Every document ends with the separator id, so one without text has one piece of length 1.
    """

    def compute(texts: list[str]) -> dict:
        end = np.array([SEPARATOR], dtype="<u4").tobytes()
        out = []
        for ids in _word_ids(path).of(texts):
            ids += end
            cuts = range(0, len(ids), 4 * sequence)
            parts = [ids[at : at + 4 * sequence] for at in cuts]
            out.append(
                [
                    {"piece": k, "start": at // 4, "length": len(p) // 4, "ids_crc32": zlib.crc32(p), "ids": p if with_ids else None}
                    for k, (at, p) in enumerate(zip(cuts, parts))
                ]
            )
        return {"pieces": out}

    cut = with_text_columns(docs, compute, T.StructType([T.StructField("pieces", T.ArrayType(PIECE))]), keep)
    kept = [c for c in keep if c not in PIECE.fieldNames()]
    return cut.select(*kept, F.inline("pieces")).drop(*([] if with_ids else ["ids"]))


def reduce_by_dominance(counts: dict[int, int], sequence: int = SEQUENCE) -> tuple[list[tuple[Pattern, int]], dict[int, int]]:
    """Fix sets that no other filling of their sequence beats; returns them and the counts left.

    For the longest piece, with room r beside it and k the longest other piece that
    fits: if k fills the room, if nothing fits, or if at most one more piece fits at
    all, then {longest, k} dominates: whatever else shares the sequence could stand in
    k's place elsewhere. If at most two more fit, {longest, k} also dominates once k is as
    long as any fitting pair together. Lengths for which no rule holds stay in the instance.
    """
    left = {n: c for n, c in counts.items() if c}
    fixed: list[tuple[Pattern, int]] = []
    for longest in sorted(left, reverse=True):
        while left.get(longest):
            room = sequence - longest
            available = sorted(n for n, c in left.items() if n <= room and c > (n == longest))
            if not available:
                fixed.append((((longest, 1),), left.pop(longest)))
                break
            k = available[-1]
            smallest: list[int] = []
            for n in available:
                smallest += [n] * min(3 - len(smallest), left[n] - (n == longest))
                if len(smallest) == 3:
                    break
            pair = len(smallest) > 1 and smallest[0] + smallest[1] <= room
            triple = len(smallest) > 2 and sum(smallest) <= room
            if k != room and pair and (triple or _best_pair(available, left, longest, room) > k):
                break
            together = left[longest] // 2 if k == longest else min(left[longest], left[k])
            fixed.append((((longest, 2),) if k == longest else ((longest, 1), (k, 1)), together))
            for n in (longest, k):
                left[n] -= together
            left = {n: c for n, c in left.items() if c}
    return fixed, left


def _best_pair(available: list[int], left: dict[int, int], longest: int, room: int) -> int:
    """Largest sum of two further pieces that fit in ``room``."""
    best, low, high = 0, 0, len(available) - 1
    while low <= high:
        a, b = available[low], available[high]
        if a + b > room or (low == high and left[a] - (a == longest) < 2):
            high -= 1
        else:
            best, low = max(best, a + b), low + 1
    return best


def best_fit(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[Pattern, int]]:
    """Best-fit, longest first, over counts: sequences filled alike are handled as one."""
    rooms: list[int] = []  # sorted
    open_: dict[int, list[tuple[Pattern, int]]] = {}

    def put(pattern: Pattern, many: int, room: int) -> None:
        if room not in open_:
            open_[room] = []
            rooms.insert(bisect_right(rooms, room), room)
        open_[room].append((pattern, many))

    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo:
            at = bisect_right(rooms, n - 1)
            if at == len(rooms):
                each = min(sequence // n, todo)
                put(((n, each),), todo // each, sequence - n * each)
                todo %= each
                continue
            room = rooms[at]
            pattern, many = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = min(room // n, todo)
            used = min(many, todo // each)
            if used < many:
                put(pattern, many - used, room)
            put((*pattern, (n, each)), used, room - n * each)
            todo -= used * each
    return [filled for group in open_.values() for filled in group]


def pack_lengths(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[Pattern, int]]:
    """Patterns of lengths, and how many sequences are filled by each, that together hold exactly ``counts``."""
    fixed, left = reduce_by_dominance(counts, sequence)
    return fixed + best_fit(left, sequence)


def placement_table(patterns: list[tuple[Pattern, int]]) -> pd.DataFrame:
    """For each length, ranges of ranks with the first sequence, the pieces per sequence and the first offset.

    The piece of rank r in a range that begins at b is number (r - b) of it: sequence
    ``sequence_0 + number // each``, offset ``offset_0 + number % each * length``.
    """
    rows, given, first = [], {}, 0
    for pattern, many in patterns:
        offset = 0
        for length, each in pattern:
            rank = given.get(length, 0)
            rows.append((length, rank, rank + many * each, first, each, offset))
            given[length] = rank + many * each
            offset += length * each
        first += many
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "sequence_0", "each", "offset_0"], dtype="int64")


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (columns ``length`` and those that identify a piece).

    ``pieces`` is read twice and must give the same rows both times, so pass a stored
    table. Only the count of each length reaches the driver, at most ``sequence`` rows.
    Pieces of one length are ranked in parts, so a very common length is no single task.
    """
    spark = pieces.sparkSession
    counts = {int(r[0]): r[1] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    parts = max(1, sum(counts.values()) // RANKED_TOGETHER)
    cut = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = cut.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before",
        F.sum("_n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    )
    ranked = (
        cut.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")))
        .join(before.drop("_n"), ["length", "_part"])
        .withColumn("_rank", F.col("_row") - 1 + F.coalesce("_before", F.lit(0)))
    )
    # One row per range of a length: a few thousand lengths with a handful of ranges each, at any number of pieces.
    table = spark.createDataFrame(placement_table(pack_lengths(counts, sequence)))
    number = F.col("_rank") - F.col("from_rank")
    return (
        ranked.join(F.broadcast(table), "length")
        .where((F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
        .select(
            *pieces.columns,
            (F.col("sequence_0") + F.floor(number / F.col("each"))).alias("sequence_id"),
            (F.col("offset_0") + number % F.col("each") * F.col("length")).alias("offset"),
        )
    )
