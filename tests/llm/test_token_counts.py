"""Token counts against the library that the vocabulary belongs to. All texts are made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from eventmart.llm import token_counts
from eventmart.llm.token_counts import Transducer, compile_vocabulary, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(model, many):
    rng = random.Random(3)
    pieces = [model.id_to_piece(i) for i in range(259, model.vocab_size())]
    alphabets = ["ab ", "aehlo  th", "  \t\nx", "0123 .", "漢字日本a ", "e", "▁ a", "=-_ ", "abcdefghijklmnopqrstuvwxyz", "éü😀\x00　 "]
    for _ in range(many):
        source = pieces if rng.random() < 0.4 else rng.choice(alphabets)
        yield "".join(rng.choice(source) for _ in range(rng.randrange(30))).replace("▁", rng.choice(["▁", " "]))


def test_counts_equal_the_library(path, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_STATES", 2_000)
    monkeypatch.setattr(token_counts, "CACHED_CHUNKS", 500)
    monkeypatch.setattr(token_counts, "CHECKED_CHARS", 700)
    compile_vocabulary.cache_clear()
    model = SentencePieceProcessor(model_file=path)
    texts = list(random_texts(model, 8_000))
    texts += ["<s> </s> <unk> <0x41>", "x" * 50_000, " " * 5_000 + "a", "\n" * 999, "aGVsbG8gd29ybGQ" * 2_000, "漢" * 3_000]
    counted = compile_vocabulary(path).count_all([" " + t.replace("▁", " ") if t else "" for t in texts])
    compile_vocabulary.cache_clear()
    assert counted.tolist() == [len(ids) for ids in model.encode(texts)]


def test_merges_that_cross_a_boundary():
    """With "bc" before "ab", the text abc is a + bc; with "ab" first it is ab + c."""
    scores = {"a": -9.0, "b": -9.0, "c": -9.0, "d": -9.0}
    assert Transducer(scores | {"bc": -1.0, "ab": -2.0, "cd": -3.0}).count_all(["abc", "abcd", "abab", "ü"]).tolist() == [2, 3, 2, 2]
    assert Transducer(scores | {"ab": -1.0, "bc": -2.0, "abcd": -3.0, "cd": -4.0}).count_all(["abc", "abcd", ""]).tolist() == [2, 1, 0]


def test_table(spark, path):
    rows = [(None, None, "a"), (1, None, "b"), (2, "", "c"), (3, "two words", "d"), (3, "two words", "d"), (4, "ünï 漢 " * 3_000, "e")]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), path, limit=100).collect()
    model = SentencePieceProcessor(model_file=path)
    expected = [(i, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 100) for i, t, _ in rows]
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got), key=str) == sorted(expected, key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
