"""Vector compression against a direct calculation. All vectors are made up for the tests."""

import hashlib
import math
import random

from eventmart.llm.vector_codes import encode_vectors, fit_codebooks, with_group_total
from eventmart.operators import lookup

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def vectors(n, length, seed=1):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25]) + rng.randrange(-40, 40) / 512 for _ in range(length)], i % 3 or None, "x", "y") for i in range(n)]
    rng.shuffle(rows)
    return rows


def direct(rows, entries, parts=4, rounds=4):
    """Codes and errors by comparing every part with every entry."""
    kept = sorted((r[0], [math.floor(1024 * x) for x in r[1]]) for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    longest = max(len(v) for _, v in kept)
    width = -(-longest // parts)
    cut = {k: [(v + [0] * parts * width)[p * width : (p + 1) * width] for p in range(parts)] for k, v in kept}
    books = [[cut[k][p] for k, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, own):
        return min((sum((a - b) ** 2 for a, b in zip(own, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        groups = [{} for _ in range(parts)]
        for own in cut.values():
            for p in range(parts):
                groups[p].setdefault(nearest(p, own[p])[1], []).append(own[p])
        for p in range(parts):
            for i, members in groups[p].items():
                books[p][i] = [sum(column) // len(members) for column in zip(*members)]
    found = {k: [nearest(p, own[p]) for p in range(parts)] for k, own in cut.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {k: (bytes(i for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, hashlib.sha256(numbers.encode()).hexdigest()


def check(spark, rows, entries):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books = fit_codebooks(table, entries=entries)
    expected, digest = direct(rows, entries)
    got = encode_vectors(table, books).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == expected and len(got) == len(expected)
    assert books.sha256() == digest


def test_codes_match_a_direct_calculation(spark):
    check(spark, vectors(300, 8), entries=16)


def test_odd_vectors(spark):
    rows = vectors(40, 8)
    same = [(100 + i, [0.5] * 8, None, "x", "y") for i in range(30)]
    bad = [(-3, None, 1, "x", "y"), (-2, [0.1, None] * 4, 1, "x", "y"), (-1, [float("nan")] * 8, 1, "x", "y"), (200, [float("-inf")] * 8, 1, "x", "y")]
    check(spark, rows + same + bad + [(300, [0.25, -0.5, 0.125], 2, "x", "y"), (301, [], 2, "x", "y")], entries=64)
    check(spark, vectors(5, 6), entries=256)


def test_no_usable_vector(spark):
    for rows in ([], [(1, None, 1, "x", "y")]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert encode_vectors(table, fit_codebooks(table)).collect() == []


def test_group_totals(spark, monkeypatch):
    rows = [(i, i % 4 or None, i * i) for i in range(50)] + [(7, 3, 49)]
    table = spark.createDataFrame(rows, "id long, label int, error long")
    expected = {}
    for _, label, error in rows:
        expected[label] = expected.get(label, 0) + error
    for _ in range(2):
        got = with_group_total(table, "label", "error", "total").collect()
        assert len(got) == len(rows) and all(r.total == expected[r.label] for r in got)
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", 1)  # as with too many groups
        monkeypatch.setattr(lookup, "COMMON_ROWS", 12)
