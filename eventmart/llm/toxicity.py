"""Toxicity scores from subword vectors.

A word is a bag of hashed character n-grams, each with a small vector; a passage
is the average of its words' n-gram vectors, and a linear softmax over that
average says whether it is toxic. Vectors and softmax are trained together, so a
misspelt or inflected insult that was never seen still shares most n-grams, and
thus most of its score, with the words it resembles.

Labels belong to whole documents while insults are a few words in them, so a text
is cut into passages and scores as its worst passage. Training runs in rounds:
first every passage carries its document's label, then those count that the
model so far finds worst in each document, beside clean ones drawn at random.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventmart.llm.batches import with_text_columns

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
FACTOR = np.uint64(0x9E3779B97F4A7C15)
DIMENSIONS = 4
GRAM_SIZES = (3, 4, 5)
PASSAGE_WORDS = 12
# Labelled documents that training reads at most.
SAMPLE_TOXIC = 1000
SAMPLE_CLEAN = 3000
# Training: rounds of so many steps, passages in a step, and Adagrad's rate.
ROUNDS = 3
STEPS = 200
BATCH = 512
RATE = 0.3
# Words whose scores a worker remembers.
CACHED_WORDS = 400_000

SCORE_FIELDS = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of all words and of the words themselves, word by word; and how many each word has."""
    marked = [f"<{w}>" for w in words]
    lengths = np.array([len(m) for m in marked])
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - starts[owner]
    powers = np.cumprod(np.full(lengths.max(), FACTOR))
    hashes, owners = [np.add.reduceat(codes * powers[place], starts)], [np.arange(len(words))]
    rolled = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, max(GRAM_SIZES) + 1):
        rolled = rolled[: len(codes) - n + 1] * FACTOR + codes[n - 1 :]
        if n in GRAM_SIZES:
            inside = np.flatnonzero((place + n <= lengths[owner])[: len(rolled)])
            hashes.append(rolled[inside] + np.uint64(n))
            owners.append(owner[inside])
    every = np.concatenate(owners)
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[np.argsort(every, kind="stable")], np.bincount(every)


def words_of(text: str) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (x.strip(".,;:!?\"'()[]{}|*#$%&<>-_") for x in text.lower().split()) if w]


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: how far each n-gram moves a passage's log-odds, the offset, and how log-odds map to a share."""

    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0

    def word_weights(self, words: list[str]) -> np.ndarray:
        """What each word adds to the log-odds of a passage, times the passage's length."""
        if not words:
            return np.zeros(0)
        grams, sizes = word_grams(words)
        return np.add.reduceat(self.weights[grams].astype(np.float64), np.cumsum(sizes) - sizes) / sizes


def _passages(words: list[str]) -> list[list[str]]:
    return [words[i : i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)]


def train(texts: list[str], toxic: list[int], share: float | None = None, seed: int = 1) -> ToxicityModel:
    """Fit n-gram vectors and softmax on labelled texts, then set scores to probabilities on a fifth held back.

    ``share`` is the share of toxic documents to expect (default: that of
    ``toxic``). Without both classes every score is that share.
    """
    back = np.arange(len(texts)) % 5 == 4
    model = _train([t for t, b in zip(texts, back) if not b], [y for y, b in zip(toxic, back) if not b], seed)
    label = np.array(toxic)[back]
    if len(set(label)) < 2:
        return model
    odds = raw_scores([t for t, b in zip(texts, back) if b], model)
    share = float(np.mean(toxic)) if share is None else share
    weight = np.where(label == 1, share / (label == 1).sum(), (1 - share) / (label == 0).sum())
    # Newton steps of a logistic regression on one variable, held near the model's own scale by a small prior.
    design, beta = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (p - label)) + 1e-3 * (beta - [1.0, 0.0])
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return replace(model, scale=max(float(beta[0]), 1e-3), shift=float(beta[1]))


class _Vocabulary:
    """Distinct words of the training texts, each with its n-grams, in flat arrays."""

    def __init__(self, texts: list[list[str]]):
        index: dict[str, int] = {}
        self.words = np.array([index.setdefault(w, len(index)) for words in texts for w in words], dtype=np.int64)
        self.grams, self.sizes = word_grams(list(index))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray) -> np.ndarray:
        """The n-grams of ``words``, one word's after the other's."""
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        return self.grams[np.arange(ends[-1]) + np.repeat(self.starts[words] - (ends - sizes), sizes)]


def _train(texts: list[str], toxic: list[int], seed: int) -> ToxicityModel:
    """Rounds of training that each draw as many toxic as clean passages and take as long for few texts as for many."""
    words = [words_of(text) for text in texts]
    label = np.array([y for y, w in zip(toxic, words) if w])
    words = [w for w in words if w]
    if len(set(label)) < 2:
        share = min(max(float(np.mean(toxic)) if toxic else 0.0, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vocabulary = _Vocabulary(words)
    # Passages as ranges of the word array.
    counts = np.array([len(w) for w in words])
    pieces = -(-counts // PASSAGE_WORDS)
    owner = np.repeat(np.arange(len(words)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = (np.cumsum(counts) - counts)[owner] + place * PASSAGE_WORDS
    size = np.minimum(PASSAGE_WORDS, counts[owner] - place * PASSAGE_WORDS)
    label = label[owner]
    clean = np.flatnonzero(label == 0)
    drawn = [clean, np.flatnonzero(label == 1)]
    state = _State(rng)
    for _ in range(ROUNDS):
        for _ in range(STEPS):
            rows = np.concatenate([rng.choice(drawn[1], BATCH // 2), rng.choice(drawn[0], BATCH // 4), rng.choice(clean, BATCH // 4)])
            own = np.repeat(start[rows] - (np.cumsum(size[rows]) - size[rows]), size[rows]) + np.arange(size[rows].sum())
            state.step(vocabulary, vocabulary.words[own], size[rows], label[rows])
        weights = np.add.reduceat(state.model().weights[vocabulary.grams], vocabulary.starts) / vocabulary.sizes
        scores = np.add.reduceat(weights[vocabulary.words], start) / size
        order = np.lexsort((-scores, owner))
        worst = order[np.concatenate([[True], np.diff(owner[order]) != 0])]
        drawn = [worst[label[worst] == y] for y in (0, 1)]
    return state.model()


class _State:
    """Vectors and softmax in training, with Adagrad's running squares."""

    def __init__(self, rng: np.random.Generator):
        self.vectors = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)  # an n-gram never seen says nothing
        self.softmax = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)
        self.squares = [np.full_like(x, 1e-6) for x in (self.vectors, self.softmax, self.bias)]

    def model(self) -> ToxicityModel:
        return ToxicityModel(self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0]), float(self.bias[1] - self.bias[0]))

    def step(self, vocabulary: _Vocabulary, words: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """One step down the mean cross-entropy of passages that hold ``lengths`` of ``words``."""
        grams, sizes = vocabulary.of(words), vocabulary.sizes[words]
        share = np.repeat(1 / (sizes * np.repeat(lengths, lengths)), sizes).astype(np.float32)
        row = np.repeat(np.repeat(np.arange(len(lengths)), lengths), sizes)
        inputs = np.bincount(row)
        mean = np.add.reduceat(self.vectors[grams] * share[:, None], np.cumsum(inputs) - inputs, axis=0)
        logits = mean @ self.softmax + self.bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(lengths)), labels] -= 1
        error /= len(lengths)
        pushed = (error @ self.softmax.T).astype(np.float32)[row] * share[:, None]
        touched, where = np.unique(grams, return_inverse=True)
        down = np.stack([np.bincount(where, pushed[:, d], len(touched)) for d in range(DIMENSIONS)], axis=1)
        self.squares[0][touched] += down**2
        self.vectors[touched] -= RATE * down / np.sqrt(self.squares[0][touched])
        for value, total, g in ((self.softmax, self.squares[1], mean.T @ error), (self.bias, self.squares[2], error.sum(axis=0))):
            total += g**2
            value -= RATE * g / np.sqrt(total)


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Train on at most so many labelled ``toxic`` and ``clean`` documents, the first by a hash of the id.

    The sample is the only part of the corpus that reaches the driver; rows
    without text or label are left out.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0]
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(toxic).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(clean)
    ).distinct()
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    # Rows that share an id all come back, so the sample is cut to its size again.
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(order, "doc_id", F.xxhash64("text")))
    ranked = texts.join(F.broadcast(chosen), "doc_id").withColumn("rank", rank)
    sample = ranked.where(F.col("rank") <= F.when(F.col("toxic") == 1, toxic).otherwise(clean))
    rows = sample.orderBy(order, "doc_id", "text").collect()
    return train([r.text for r in rows], [int(r.toxic) for r in rows], share)


class _WordWeights(dict):
    """Place of each distinct word in a growing array of weights; begun anew once it holds ``CACHED_WORDS``."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.weights = np.zeros(0)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The weights of each text's words."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.weights = self.weights[:0]
        index = [np.fromiter(map(self.__getitem__, words), dtype=np.int64) for words in texts]
        self.weights = np.concatenate([self.weights, self.model.word_weights(list(islice(self, len(self.weights), None)))])
        return [self.weights[i] for i in index]


def raw_scores(texts: list[str], model: ToxicityModel, known: _WordWeights | None = None) -> np.ndarray:
    """Log-odds of each text's worst run of ``PASSAGE_WORDS`` words.

    Every run is looked at, not only those that begin at a multiple of its length.
    A text without words scores by the offset alone, as an empty passage does.
    """
    known = _WordWeights(model) if known is None else known
    out = np.zeros(len(texts))
    for i, weights in enumerate(known.of([words_of(text) for text in texts])):
        if len(weights):
            total = np.concatenate([[0.0], np.cumsum(weights)])
            n = min(PASSAGE_WORDS, len(weights))
            out[i] = ((total[n:] - total[:-n]) / n).max()
    return out + model.offset


def score_texts(texts: list[str], model: ToxicityModel, known: _WordWeights | None = None) -> np.ndarray:
    """Probability that each text is toxic."""
    return 1 / (1 + np.exp(-np.clip(model.scale * raw_scores(texts, model, known) + model.shift, -50, 50)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, keep=None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document."""
    cache: dict = {}

    def compute(texts: list[str]) -> dict:
        score = score_texts(texts, model, cache.setdefault("known", _WordWeights(model)))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return with_text_columns(docs, compute, SCORE_FIELDS, keep)
