"""Language identification of whole texts, with the language of every span.

Each word gets a log-likelihood under every language from character n-grams that
were counted in labelled texts. The script of its letters first narrows which
languages it may belong to. A Viterbi pass over the words then finds the best
labelling when each change of language costs a fixed penalty, so single odd words
follow their surroundings while longer foreign passages keep their own label.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.batches import with_text_columns

# First code point of each range and its script, up to the next range. Letters elsewhere count as "other".
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"),
]
_STARTS = [start for start, _ in SCRIPT_RANGES]

UNDETERMINED = "und"
GRAM_SIZES = (2, 3)
# Labelled texts of each language that training reads at most.
SAMPLE_PER_LANGUAGE = 300
# Log-likelihood that a change of language costs.
SWITCH_PENALTY = 12.0
# Largest gap between two languages that one word can open, so that no single word forces a change.
WORD_CLIP = 8.0
CACHED_WORDS = 400_000
# Scores, one per word and language, that the table of known words and a batch of texts hold at most.
HELD_SCORES = 8_000_000

LANGUAGE_FIELDS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def script_of(word: str) -> str | None:
    """Script of the first letter of ``word``; None without a letter."""
    for c in word:
        if c.isalpha():
            return SCRIPT_RANGES[bisect_right(_STARTS, ord(c)) - 1][1]
    return None


def grams_of(word: str) -> list[str]:
    marked = f"<{''.join(c for c in word.lower() if c.isalpha())}>"
    return [marked[i : i + n] for n in GRAM_SIZES for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of character n-grams per language, and the scripts each language is written in.

    ``grams`` maps an n-gram to its row of ``table``; the last row stands for unseen ones.
    """

    languages: list[str]
    grams: dict[str, int]
    table: np.ndarray
    scripts: dict[str, np.ndarray]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word in each language relative to its best one; zeros where a word tells nothing."""
        out = np.zeros((len(words), len(self.languages)))
        allowed = [self.scripts.get(script_of(w)) for w in words]
        telling = np.flatnonzero([a is not None for a in allowed])
        if not len(telling):
            return out
        bags = [grams_of(words[i]) for i in telling]
        sizes = np.array([len(b) for b in bags])
        unseen = len(self.table) - 1
        rows = np.fromiter((self.grams.get(g, unseen) for b in bags for g in b), dtype=np.int64)
        total = np.add.reduceat(self.table[rows], np.cumsum(sizes) - sizes)
        total = np.where(np.array([allowed[i] for i in telling]), total, -np.inf)
        out[telling] = np.maximum(total - total.max(axis=1, keepdims=True), -WORD_CLIP)
        return out


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Count the n-grams of labelled texts and smooth their frequencies by one half."""
    languages = sorted(set(langs))
    words = {lang: Counter() for lang in languages}
    for text, lang in zip(texts, langs):
        words[lang].update(text.split())
    counts: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for k, lang in enumerate(languages):
        for word, n in words[lang].items():
            script = script_of(word)
            if script is None:
                continue
            scripts.setdefault(script, np.zeros(len(languages)))[k] += n
            for g in grams_of(word):
                if g not in counts:
                    counts[g] = np.zeros(len(languages))
                counts[g][k] += n
    total = np.maximum(sum(counts.values(), np.zeros(len(languages))), 1)
    size = len(counts) + 1
    # A script belongs to a language that writes at least a twentieth of its words in it.
    written = np.maximum(sum(scripts.values(), np.zeros(len(languages))), 1)
    usual = {s: n / written >= 0.05 for s, n in scripts.items()}
    kept = [g for g, n in counts.items() if n.sum() > 1]
    table = np.array([counts[g] for g in kept] + [np.zeros(len(languages))]).reshape(len(kept) + 1, -1)
    return LanguageModel(
        languages,
        {g: i for i, g in enumerate(kept)},
        np.log((table + 0.5) / (total + 0.5 * size)),
        {s: who for s, who in usual.items() if who.any()},
    )


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` labelled texts of each language, the first by a hash of the id.

    Every language with a label is learnt. Only this sample reaches the driver. Rows
    without text or label are left out.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    # Each task ranks its own rows first and passes on at most ``per_language`` of each language.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= per_language).select("doc_id", "lang").distinct()
    texts = known.join(F.broadcast(chosen), ["doc_id", "lang"])
    # Rows that share an id all come back, so the sample is cut to its size again.
    again = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    texts = texts.withColumn("rank", F.row_number().over(again)).where(F.col("rank") <= per_language)
    rows = texts.select("text", "lang").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


class _WordRows(dict):
    """Row of each distinct word in a growing table of scores; begun anew once it is full."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((0, len(model.languages)))
        self.letters = np.zeros(0, dtype=np.int64)
        self.told = np.zeros(0, dtype=np.int64)  # letters of words that speak for some language

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row

    def rows(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > min(CACHED_WORDS, HELD_SCORES // max(1, len(self.model.languages))):
            self.clear()
            self.scores, self.letters, self.told = self.scores[:0], self.letters[:0], self.told[:0]
        index = [np.fromiter(map(self.__getitem__, text.split()), dtype=np.int64) for text in texts]
        new = list(islice(self, len(self.letters), None))
        scores = self.model.word_scores(new)
        letters = np.array([sum(map(str.isalpha, w)) for w in new], dtype=np.int64)
        telling = scores.any(axis=1) if scores.shape[1] > 1 else np.array([script_of(w) in self.model.scripts for w in new], dtype=bool)
        self.scores = np.concatenate([self.scores, scores])
        self.letters = np.concatenate([self.letters, letters])
        self.told = np.concatenate([self.told, letters * telling])
        return index


def label_words(scores: list[np.ndarray]) -> list[np.ndarray]:
    """Best language of every word of each text, all texts of a batch advancing together.

    ``scores`` holds one (words x languages) array per text. Changing language
    costs ``SWITCH_PENALTY``.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    if not len(lengths) or not lengths[0]:
        return [np.zeros(0, dtype=np.int32) for _ in scores]
    # Words by position: first words of all texts, then second words, ...; longer texts come first.
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    offsets = np.cumsum(alive) - alive
    flat = np.concatenate([scores[i] for i in order])
    place = np.concatenate([offsets[:n] + k for k, n in enumerate(lengths)])
    steps = np.empty_like(flat)
    steps[place] = flat
    came = np.empty(len(flat), dtype=np.int32)  # best language one word earlier
    moved = np.empty(flat.shape, dtype=bool)
    total = np.zeros((len(lengths), flat.shape[1]))
    for at, n in zip(offsets, alive):
        now = total[:n]
        best = now.argmax(axis=1)
        change = now[np.arange(n), best][:, None] - SWITCH_PENALTY
        came[at : at + n] = best
        moved[at : at + n] = change > now
        total[:n] = np.maximum(now, change) + steps[at : at + n]
    state = total.argmax(axis=1)
    chosen = np.empty(len(flat), dtype=np.int32)
    for at, n in zip(offsets[::-1], alive[::-1]):
        chosen[at : at + n] = state[:n]
        state[:n] = np.where(moved[np.arange(at, at + n), state[:n]], came[at : at + n], state[:n])
    out: list = [None] * len(scores)
    cuts = np.split(chosen[place], np.cumsum(lengths)[:-1])
    for i, labels in zip(order, cuts):
        out[i] = labels
    return out


def identify(texts: list[str], model: LanguageModel, rows: _WordRows | None = None) -> tuple[list[str], np.ndarray]:
    """The language that most letters of each text belong to, and their share of all its letters.

    Words in a script that no known language uses count for none, so a text of such words scores 0.
    """
    rows = _WordRows(model) if rows is None else rows
    k = len(model.languages)
    # With many languages, texts go in smaller batches; a word has two characters or more with the space after it.
    if len(texts) > 1 and k * sum(map(len, texts)) > 2 * HELD_SCORES:
        halves = [identify(part, model, rows) for part in (texts[: len(texts) // 2], texts[len(texts) // 2 :])]
        return halves[0][0] + halves[1][0], np.concatenate([halves[0][1], halves[1][1]])
    index = rows.rows(texts)
    table, letters = rows.scores, rows.letters
    names, shares = [], np.zeros(len(texts))
    for i, (words, labels) in enumerate(zip(index, label_words([table[w] for w in index]) if k else [None] * len(index))):
        held = letters[words] if len(words) else np.zeros(0)
        if not k or not held.sum():
            names.append(UNDETERMINED)
            continue
        per = np.bincount(labels, held, k)
        best = int(per.argmax())
        names.append(model.languages[best])
        shares[i] = rows.told[words][labels == best].sum() / per.sum()
    return names, shares


def language_spans(text: str, model: LanguageModel) -> list[tuple[int, int, str]]:
    """Runs of words with one language: first word, word after the last, language."""
    words = text.split()
    if not words or not model.languages:
        return []
    labels = label_words([model.word_scores(words)])[0]
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(words)]
    return [(a, b, model.languages[labels[a]]) for a, b in zip(cuts, cuts[1:])]


def identify_languages(docs: DataFrame, model: LanguageModel, keep=None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    Texts that are NULL or have no letter get ``und`` and score 0, as does every
    text if the model knows no language.
    """
    cache: dict = {}

    def compute(texts: list[str]) -> dict:
        names, shares = identify(texts, model, cache.setdefault("rows", _WordRows(model)))
        return {"lang_pred": names, "score": shares}

    return with_text_columns(docs, compute, LANGUAGE_FIELDS, keep)
