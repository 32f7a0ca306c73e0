"""Byte-level BPE over whole texts: ids with character offsets, and back to bytes.

The vocabulary is a file of token bytes and ranks. It is turned into a tokenizer
of the tokenizers library, which works on characters, by giving each byte a
character of its own. Decoding looks up the bytes of each id, so characters that
were split over several tokens come back whole.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from eventmart.llm.batches import with_text_columns

# How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES = r" \t\n\r\f\v"
# Other characters that some library counts as white space; texts with one are encoded in one piece.
_RARE_SPACES = r"\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff"
RARE_SPACE = re.compile(f"[{_RARE_SPACES}]")
# No token crosses from a non-space into a space, so texts are encoded in pieces that begin there.
PIECE = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
# Pieces that keep their ids when they are encoded in a row.
JOINABLE = re.compile(f"[{_SPACES}]+[^{_SPACES}{_RARE_SPACES}]+")
JOINED_PIECES = 1000
CACHED_PIECES = 400_000

IDS = T.StructField("ids", T.ArrayType(T.IntegerType(), False))
OFFSET_FIELDS = [T.StructField("starts", T.ArrayType(T.IntegerType(), False)), T.StructField("ends", T.ArrayType(T.IntegerType(), False))]


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one in Latin-1, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@functools.lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """The tokenizer that merges by the ranks in ``path``.

    Ranks order tokens, not pairs: any two neighbours that form a token may merge,
    the lowest token first. So every way to cut a token in two known ones is a merge.
    """
    characters = byte_characters()
    ranks = read_ranks(path)
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


class _Pieces(dict):
    """Ids of pieces of text as 32-bit numbers, or lists of ids and character offsets; remembered up to ``CACHED_PIECES``."""

    def __init__(self, path: str, offsets: bool):
        self.tokenizer, self.offsets = load_tokenizer(path), offsets
        ranks = read_ranks(path)
        self.widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)  # bytes of each token
        self.widths[list(ranks.values())] = [len(token) for token in ranks]

    def learn(self, pieces: set[str]) -> None:
        if len(self) > CACHED_PIECES:
            self.clear()
        new = [p for p in pieces if p not in self]
        if self.offsets:
            for piece, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
                self[piece] = (found.ids, found.offsets)
            return
        joinable = [p for p in new if JOINABLE.fullmatch(p)]
        rows = [joinable[i : i + JOINED_PIECES] for i in range(0, len(joinable), JOINED_PIECES)]
        rows += [[p] for p in new if not JOINABLE.fullmatch(p)]
        for row in rows:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(row)], add_special_tokens=False)[0].ids, dtype=np.int32)
            # A piece ends with the token that ends at its last byte.
            ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(p.encode()) for p in row])) + 1
            every, start = ids.tobytes(), 0
            for piece, end in zip(row, (ends * ids.itemsize).tolist()):
                self[piece] = every[start:end]
                start = end


def encode_documents(docs: DataFrame, path: str, offsets: bool = False, keep=None) -> DataFrame:
    """Add ``ids`` to every document, and with ``offsets`` the characters (``starts`` to ``ends``) each token covers.

    A token that holds only part of a character covers that whole character. A NULL
    or empty text has no ids.
    """
    cache: dict = {}

    def compute(texts: list[str]) -> dict:
        known = cache.setdefault("pieces", _Pieces(path, offsets))
        cut = [[t] if RARE_SPACE.search(t) else PIECE.findall(t) for t in texts]
        known.learn(set().union(*cut))
        if not offsets:
            return {"ids": [np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype=np.int32) for pieces in cut]}
        out: dict = {"ids": [], "starts": [], "ends": []}
        for pieces in cut:
            at, ids, spans = 0, [], []
            for piece in pieces:
                own, places = known[piece]
                ids += own
                spans += [(a + at, b + at) for a, b in places]
                at += len(piece)
            out["ids"].append(ids)
            out["starts"].append([a for a, _ in spans])
            out["ends"].append([b for _, b in spans])
        return out

    return with_text_columns(docs, compute, T.StructType([IDS, *(OFFSET_FIELDS if offsets else [])]), keep)


def decode_documents(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for (UTF-8 if they encode a whole text); NULL ids give no bytes."""
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*encoded.select(*kept).schema, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(path)
        table = np.full(max(ranks.values()) + 1, b"", dtype=object)
        for token, rank in ranks.items():
            table[rank] = token
        for batch in batches:
            rows = batch.column(ids)
            every = rows.flatten().to_numpy()
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            decoded = [b"".join(table[every[a:b]].tolist()) for a, b in zip([0, *ends], ends)]
            columns = [batch.column(c) for c in kept] + [pa.array(decoded, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return encoded.select(*kept).mapInArrow(run, schema)
