"""Which beginnings conversations share: the trie of their turns, with what storing each beginning once would save.

Equal conversations are counted first, so that a very common one is a single row. The
different ones are sorted by their turns and cut into blocks. In a block, neighbours in the
order are joined by edges as deep as their common beginning, and union-find takes the edges
from the deepest to the shallowest: whenever components meet, a branching node comes into
being. Only nodes on the first and the last conversation of a block can go on in another
block. Everything below them is final and contracted into sums; the nodes at the edges
are merged across blocks by the digest of their beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventmart.operators.lookup import look_up
from eventmart.session import new_workspace

KEY_BYTES = 16  # of the digest of one turn
# Different conversations in one block of the forest.
BLOCK = 100_000
# Ids of equal conversations are put in order by ranges of this many ids.
ID_RANGE = 100_000

NOTHING = hashlib.sha256(b"").hexdigest()

PATHS = T.StructType(
    [
        T.StructField("path", T.BinaryType()),  # the digests of all turns in a row
        T.StructField("sizes", T.ArrayType(T.LongType())),  # UTF-8 bytes of each turn's text
        T.StructField("n_convs", T.LongType()),
        T.StructField("conv_id", T.LongType()),  # the least id
        T.StructField("ends_sha256", T.StringType()),
    ]
)

NODES = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("depth", T.LongType()),
        T.StructField("parent_conv_id", T.LongType()),
        T.StructField("n_convs", T.LongType()),
        T.StructField("n_children", T.LongType()),
        T.StructField("n_leaves", T.LongType()),
        T.StructField("saved_tokens", T.LongType()),
        T.StructField("ends_sha256", T.StringType()),
        # Only for nodes at the edge of a block, which are merged across blocks:
        T.StructField("node", T.BinaryType()),
        T.StructField("above", T.ArrayType(T.BinaryType())),  # this node and all above it, from the root
        T.StructField("size", T.LongType()),
        # The parent of any node whose parent is at the edge.
        T.StructField("parent", T.BinaryType()),
    ]
)


class Path(NamedTuple):
    path: bytes
    sizes: list[int]
    n_convs: int
    conv_id: int
    ends_sha256: str


class Chain:
    """Nodes one below the other with the same conversations; the last may branch."""

    def __init__(self, path: Path, depth: int, first: int, last: int):
        self.path, self.bottom, self.top = path, depth, 0  # any conversation in it; the depths it spans
        self.first, self.last = first, last  # places of its conversations in the block
        self.n_convs, self.conv_id, self.ends = 0, None, None
        self.children = self.leaves = self.saved = 0  # of the final subtrees below
        self.parent: Chain | None = None
        self.merged: Chain | None = None

    def take(self, other: Chain) -> None:
        """Count the conversations of ``other`` here too."""
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.n_convs += other.n_convs
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)

    def absorb(self, other: Chain) -> None:
        """Become one with a chain that ends in the same node."""
        self.take(other)
        self.ends = self.ends or other.ends
        self.children, self.leaves, self.saved = self.children + other.children, self.leaves + other.leaves, self.saved + other.saved
        other.merged = self

    def adopt(self, child: Chain, block: int) -> None:
        """Take ``child`` as a branch. Unless it can go on in another block, it is final, and its sums count here."""
        self.take(child)
        child.parent, child.top = self, self.bottom + 1
        if not child.at_edge(block):
            child.leaves = child.leaves or 1
            self.children += 1
            self.leaves += child.leaves
            self.saved += child.saved + (child.n_convs - 1) * sum(child.path.sizes[self.bottom : child.bottom])

    def at_edge(self, block: int) -> bool:
        return self.first == 0 or self.last == block - 1

    def current(self) -> Chain:
        chain = self
        while chain.merged:
            chain = chain.merged
        return chain


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from the start."""
    if b.startswith(a):
        return len(a) // KEY_BYTES
    at = 0
    while a[at : at + KEY_BYTES] == b[at : at + KEY_BYTES]:
        at += KEY_BYTES
    return at // KEY_BYTES


def grow_chains(paths: list[Path]) -> list[Chain]:
    """The forest of different, sorted conversations, by union-find over neighbours, those with most in common first."""
    chains = [Chain(p, len(p.sizes), i, i) for i, p in enumerate(paths)]
    for chain, p in zip(chains, paths):
        chain.n_convs, chain.conv_id, chain.ends = p.n_convs, p.conv_id, p.ends_sha256
    component = list(range(len(paths)))
    top = list(chains)  # the highest chain of each component, at the component's root

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = i = component[component[i]]
        return i

    depths = [common_turns(a.path, b.path) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
        depth, left, right = depths[i], find(i), find(i + 1)
        a, b = top[left], top[right]
        if b.bottom == depth < a.bottom:
            a, b = b, a
        if a.bottom > depth:
            node = Chain(a.path, depth, a.first, a.last)
            node.adopt(a, len(paths))
            chains.append(node)
            a = node
        if b.bottom == depth:
            a.absorb(b)
        else:
            a.adopt(b, len(paths))
        component[right], top[left] = left, a
    return [chain for chain in chains if not chain.merged]


def beginnings(path: bytes) -> list[bytes]:
    """Digest of each beginning of a conversation, from none to all of its turns."""
    so_far, digests = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path) + KEY_BYTES, KEY_BYTES):
        digests.append(so_far.digest())
        so_far.update(path[at : at + KEY_BYTES])
    return digests


def block_nodes(paths: list[Path]) -> Iterator[tuple]:
    """Rows of ``NODES`` for one block: final ones, and parts of those at its edges."""
    for chain in grow_chains(paths):
        parent = chain.parent.current() if chain.parent else None
        if chain.at_edge(len(paths)):
            ids = beginnings(chain.path.path[: chain.bottom * KEY_BYTES])
            for depth in range(chain.top, chain.bottom + 1):
                below = (chain.children, chain.leaves, chain.saved, chain.ends) if depth == chain.bottom else (0, 0, 0, None)
                size = chain.path.sizes[depth - 1] if depth else 0
                above = ids[: depth + 1]
                yield (chain.conv_id, depth, None, chain.n_convs, *below, ids[depth], above, size, ids[depth - 1] if depth else None)
            continue
        children, saved, ends = chain.children, chain.saved, chain.ends
        for depth in range(chain.bottom, chain.top - 1, -1):
            saved += (chain.n_convs - 1) * chain.path.sizes[depth - 1]
            above, edge = chain.conv_id, None
            if depth == chain.top:
                above = parent.conv_id
                if parent.at_edge(len(paths)):
                    above, edge = None, beginnings(parent.path.path[: parent.bottom * KEY_BYTES])[-1]
            yield (chain.conv_id, depth, above, chain.n_convs, children, chain.leaves, saved, ends, None, None, None, edge)
            children, ends = 1, None


def _batches(rows: Iterable[tuple], schema: T.StructType, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    arrow, held = to_arrow_schema(schema), []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def different_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of ``PATHS``: each different row of turns once, with how many conversations have it and a digest of their ids.

    The ids of equal conversations are put in order in ranges of ``ID_RANGE``, and the ranges are
    digested one after the other, so that no task holds all ids of a very common conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes")
    )
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = whole.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), ids.alias("ids")
    )

    def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined() -> Iterator[tuple]:
            last = None
            for path, sizes, n, least, text in _rows(batches):
                if path == last:
                    digest.update(b",")
                    many += n
                else:
                    if last is not None:
                        yield last, own, many, first, digest.hexdigest()
                    last, own, many, first, digest = path, sizes, n, least, hashlib.sha256()
                digest.update(text.encode())
            if last is not None:
                yield last, own, many, first, digest.hexdigest()

        return _batches(joined(), PATHS)

    ordered = ranges.repartition("path").sortWithinPartitions("path", "range")
    return ordered.select("path", "sizes", "n_convs", "conv_id", "ids").mapInArrow(join_ranges, PATHS)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, NULL first; turns of equal number come in a fixed order.
    A NULL role or text counts as empty, repeated rows as turns of their own. A conversation must fit in a row
    when its turns are reduced to 24 bytes each. ``conversations`` may add ids without turns. An empty table has no nodes.

    ``conv_id`` is the least conversation that begins so and ``depth`` the number of turns, from 0 (the root).
    ``parent_conv_id`` is that of the beginning one turn shorter; ``n_convs``, ``n_children`` and ``n_leaves`` count the conversations,
    the beginnings one turn longer, and the longest ones. ``saved_tokens`` are the text bytes that storing
    every beginning once saves from this turn on, and ``ends_sha256`` is a digest of the ids that end here.
    """
    spark = turns.sparkSession
    work = new_workspace(spark, "prefix-trie")
    different_conversations(turns, conversations).write.parquet(f"{work}/paths")
    paths = spark.read.schema(PATHS).parquet(f"{work}/paths")

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            block: list[Path] = []
            for row in _rows(batches):
                block.append(Path(*row))
                if len(block) == BLOCK:
                    yield from block_nodes(block)
                    block = []
            if block:
                yield from block_nodes(block)

        return _batches(nodes(), NODES)

    paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(forest, NODES).write.parquet(f"{work}/nodes")
    nodes = spark.read.schema(NODES).parquet(f"{work}/nodes")
    edges = _merge_edges(nodes.where(F.col("node").isNotNull()))
    edges.write.parquet(f"{work}/edges")
    edges = spark.read.schema(edges.schema).parquet(f"{work}/edges")
    inner = nodes.where(F.col("node").isNull())
    result = NODES.fieldNames()[:8]
    every = inner.select(*result, "parent").unionByName(edges.select(*result, "parent"))
    least = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return (
        look_up(every, least, "parent")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
        .select(*result)
    )


def _merge_edges(parts: DataFrame) -> DataFrame:
    """Nodes at the edges of blocks, each once, with sums over all blocks.

    There are at most two of each depth for every block. Each adds its own leaf and savings to all nodes above it.
    """
    first = [F.first(c).alias(c) for c in ("depth", "parent_conv_id", "parent", "above", "size")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    once = parts.groupBy("node").agg(*first, *sums, F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"))
    below = once.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("_below"))
    own = (
        once.join(below, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("_below", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size"))
    )
    totals = (
        own.select(F.explode("above").alias("node"), "n_leaves", "saved_tokens")
        .groupBy("node")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    return own.drop("n_leaves", "saved_tokens", "_below").join(totals, "node")
