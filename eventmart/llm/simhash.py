"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Equal fingerprints are one node. Fingerprints within ``MAX_BITS`` bits agree on at
least three of six bit ranges, which splits the search into small groups of
fingerprints that share three ranges. Within a group, the Hamming distances of each
fingerprint to a fixed set of reference fingerprints (pivots) are tabulated; by the
triangle inequality, two fingerprints whose distances to any pivot differ by more
than ``MAX_BITS`` cannot be linked, and only the others are compared in full. A group
yields no more links than it has members, enough to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.batches import with_text_columns
from eventmart.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Bit ranges of the fingerprint; any MAX_BITS changed bits leave three of the six untouched.
RANGES = [(0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64)]
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 24, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprints(texts: list[str], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if more than half of its word shingles' hashes have it.

    Letters A to Z count as lower case. A text shorter than a shingle is one shingle; one without words is zero.
    """
    hashes: list[int] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    of = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        words = text.encode().lower().split()
        shingles = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words] if words else []
        before = len(hashes)
        hashes += [of(s, HASH_SEED) for s in map(b" ".join, shingles)]
        counts[i] = len(hashes) - before
    out = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    h = np.array(hashes, dtype=np.uint64)
    starts = (np.cumsum(counts) - counts)[full]
    for bit in range(64):
        ones = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(1), starts)
        out[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, keep=None) -> DataFrame:
    """Add each text's SimHash as the signed 64-bit column ``fingerprint``."""
    return with_text_columns(docs, lambda texts: {"fingerprint": fingerprints(texts, shingle).view(np.int64)}, FINGERPRINT, keep)


def group_links(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one group as all pairs within ``max_bits`` would.

    A breadth-first walk: each fingerprint reached takes its neighbours out of those
    still unreached, so a dense group is done after a few steps.
    """
    table = np.bitwise_count(members[:, None] ^ PIVOTS).astype(np.int8)
    unreached = np.arange(1, len(members))
    queue, links = [0], []
    while len(unreached):
        if not queue:
            queue, unreached = [unreached[0]], unreached[1:]
        x = queue.pop()
        may = (np.abs(table[unreached] - table[x]) <= max_bits).all(axis=1)
        near = np.zeros(len(unreached), dtype=bool)
        near[may] = np.bitwise_count(members[unreached[may]] ^ members[x]) <= max_bits
        for y in unreached[near]:
            links.append((int(members[x].view(np.int64)), int(members[y].view(np.int64))))
            queue.append(y)
        unreached = unreached[~near]
    return links


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the distinct ``fingerprint`` values that connect all pairs within ``MAX_BITS`` bits."""
    masks = [sum(((1 << b) - (1 << a)) for a, b in some) for some in combinations(RANGES, 3)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    grouped = (
        distinct.select("fingerprint", F.explode(keys).alias("k"))
        .select("k.way", "k.part", "fingerprint")
        .repartition("way", "part")
        .sortWithinPartitions("way", "part", "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), dtype=np.int64)  # the last group, which may go on in the next batch
        for batch in _and_end(batches):
            if batch is not None:
                rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
                held = np.concatenate([held, rows])
            if not len(held):
                continue
            cuts = np.flatnonzero((np.diff(held[:, :2], axis=0) != 0).any(axis=1)) + 1
            bounds = np.concatenate([[0], cuts, [len(held)]])
            done = len(bounds) - (2 if batch is not None else 1)
            links = []
            for g in np.flatnonzero(np.diff(bounds[: done + 1]) > 1):
                links += group_links(held[bounds[g] : bounds[g + 1], 2].copy().view(np.uint64))
            held = held[bounds[done] :]
            ends = np.array(links, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return grouped.mapInArrow(run, "a long, b long").distinct()


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the least doc_id that can be reached over fingerprints at most
    ``MAX_BITS`` apart, the document's own included. NULL and empty texts all have the
    fingerprint zero and so belong together; a NULL doc_id is never a component's name
    unless no other is there.
    """
    marked = add_fingerprints(docs, shingle, keep=["doc_id"]).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = connected_components(fingerprint_links(nodes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    named = nodes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
