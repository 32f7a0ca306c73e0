"""Token counts of whole texts without building the tokens: a vocabulary compiled into a transducer.

The vocabulary merges neighbouring characters and pieces, best score first. Of such a
segmentation every part is itself what the merges make of that stretch of text, and a
row of pieces is right exactly if each piece, and each two neighbours, come out of the
merges unchanged. So a reader that moves from left to right needs to know, for every
place where a piece may still be under way, only the piece that ends there. These
are the states; each transition carries the change in the number of tokens. States and
transitions are worked out when a text first needs them and looked up from then on.

Texts are cut into chunks where no piece can cross. Whatever state a chunk is entered
in, it is left in the same one with the same count added, so the maps of chunks compose by
addition: a running sum over all chunks of a batch gives each text its count.
"""

from __future__ import annotations

import functools
import math
import re
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from eventmart.llm.batches import with_text_columns

SPACE_MARK = "▁"  # how vocabularies write a space
LIMIT = 4096
# Remembered per worker: counts of chunks up to this length, and states. Both start afresh when full.
CACHED_CHUNKS, CACHED_CHUNK_CHARS = 500_000, 64
CACHED_STATES = 300_000
CHECKED_CHARS = 50_000  # of one chunk, between checks of the number of states

Start = tuple[str, str, int]  # text since a place, the piece that ends at that place, tokens since then


class Run(NamedTuple):
    """How a short text merges on its own: the cost of each next merge, and its first and last part before that merge."""

    whole: bool  # it becomes a single piece
    costs: list[float]
    heads: list[str]
    tails: list[str]
    ends: set[str]  # the different tails


class State(dict):
    """Transitions by character: the change in the number of tokens, and the next state."""

    __slots__ = ("last", "starts", "transducer")

    def __init__(self, transducer: Transducer, starts: tuple[Start, ...], last: str):
        self.transducer, self.starts, self.last = transducer, starts, last

    def __missing__(self, character: str) -> tuple[int, State]:
        self[character] = found = self.transducer.step(self, character)
        return found


class Transducer:
    """Counts the pieces that merging by ``scores`` makes of a text.

    A character without a piece of its own counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.begun = {piece[:i] for piece in scores for i in range(1, len(piece))}
        # Characters of longer pieces. Beside any other character a text can be cut, and before a space that follows a non-space.
        joined = "".join(sorted({c for piece in scores if len(piece) > 1 for c in piece} - {" "}))
        if any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError("the vocabulary has pieces with a space after another character")
        self.chunk = re.compile(f" *[{re.escape(joined)}]+| +|[^ {re.escape(joined)}]+" if joined else "(?s:.)")
        self.runs = functools.lru_cache(maxsize=None)(self._run)  # at most one per piece and character met in a row
        self.chunks: dict[str, int] = {}
        self.forget_states()

    def forget_states(self) -> None:
        self.runs.cache_clear()
        self.states: dict[tuple, State] = {}
        self.first = State(self, (), "")

    def _run(self, text: str) -> Run:
        """Merge ``text`` on its own: the best score first, then the leftmost."""
        parts, costs, heads, tails = list(text), [], [text[0]], [text[-1]]
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            cost, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            costs.append(cost)
            heads.append(parts[0])
            tails.append(parts[-1])
        return Run(len(parts) == 1, [*costs, math.inf], heads, tails, set(tails))

    def together(self, before: str, piece: str) -> bool:
        """Whether ``piece`` comes out of the merges whole, and no merge joins it with the piece before it.

        Both are merged side by side, in the order in which merging the whole text would do it.
        """
        right = self.runs(piece)
        if not right.whole or not before:
            return right.whole
        left, i, j = self.runs(before), 0, 0
        while True:
            across = self.scores.get(left.tails[i] + right.heads[j])
            if across is not None and -across < left.costs[i] and -across <= right.costs[j]:
                return False
            if left.costs[i] == right.costs[j] == math.inf:
                return True
            if left.costs[i] <= right.costs[j]:
                i += 1
            else:
                j += 1

    def matters(self, before: str, text: str) -> bool:
        """Whether a merge could ever join the end of ``before`` with a piece that begins with ``text``."""
        for tail in self.runs(before).ends if before else ():
            if tail + text in self.begun:
                return True
            for i in range(1, len(text) + 1):
                if tail + text[:i] in self.scores:
                    return True
        return False

    def step(self, state: State, character: str) -> tuple[int, State]:
        """Read one character: exactly one piece can end with it."""
        change, last = 1 if character in self.scores else len(character.encode()), character
        starts = []
        for text, before, tokens in state.starts:
            piece = text + character
            if last == character and piece in self.scores and self.together(before, piece):
                change, last = 1 - tokens, piece
            if piece in self.begun:
                starts.append((piece, before, tokens))
        if character in self.begun:
            starts.append((character, state.last, 0))
        # The piece before a start is kept only where it can still make a difference, so that few states are told apart.
        key = (tuple([(t, b if self.matters(b, t) else "", n + change) for t, b, n in starts]), last)
        if key not in self.states:
            self.states[key] = State(self, *key)
        return change, self.states[key]

    def count(self, chunk: str) -> int:
        """Tokens of one chunk."""
        known = self.chunks.get(chunk)
        if known is None:
            known, state = 0, self.first
            for at in range(0, len(chunk), CHECKED_CHARS):
                if len(self.states) > CACHED_STATES:
                    self.forget_states()
                    state = State(self, state.starts, state.last)
                for character in chunk[at : at + CHECKED_CHARS]:
                    change, state = state[character]
                    known += change
            if len(chunk) <= CACHED_CHUNK_CHARS:
                if len(self.chunks) >= CACHED_CHUNKS:
                    self.chunks.clear()
                self.chunks[chunk] = known
        return known

    def count_all(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        chunks = [self.chunk.findall(text) for text in texts]
        ends = np.fromiter(accumulate(map(len, chunks), initial=0), dtype=np.int64)
        counts = np.fromiter(map(self.count, chain.from_iterable(chunks)), dtype=np.int64, count=int(ends[-1]))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])


@functools.lru_cache(maxsize=2)
def compile_vocabulary(path: str) -> Transducer:
    """The transducer of a sentencepiece BPE model that leaves characters as they are and puts a space before each text."""
    model = SentencePieceProcessor(model_file=path)
    if model.normalize(" ﬁ  a ") != f"{SPACE_MARK}{SPACE_MARK}ﬁ{SPACE_MARK}{SPACE_MARK}a{SPACE_MARK}":
        raise ValueError(f"{path} changes the characters or spaces of a text, which counting does not support")
    special = (model.is_control, model.is_unknown, model.is_byte)
    ids = [i for i in range(model.vocab_size()) if not any(kind(i) for kind in special)]
    return Transducer({model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i) for i in ids})


def count_tokens(docs: DataFrame, path: str, limit: int = LIMIT, keep=None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every document.

    ``path`` is a sentencepiece BPE model with byte fallback; begin and end tokens are not
    counted, and their strings in a text are ordinary text. A NULL or empty text has no
    tokens. Repeated rows are counted each; columns with the new names are replaced.
    """

    def compute(texts: list[str]) -> dict:
        spaced = [" " + text.replace(SPACE_MARK, " ") if text else "" for text in texts]
        return {
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": compile_vocabulary(path).count_all(spaced),
        }

    fields = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return with_text_columns(docs, compute, fields, keep).withColumn("over_limit", F.col("n_tokens") > limit)
