"""Stages of the corpus pipeline on stored tables. All texts are made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, folder, rows):
    path = str(folder / "docs")
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_documents_without_any_label_stay(spark, tmp_path):
    docs = stored(spark, tmp_path, [(1, "the river rose", None), (2, "漢字", None), (3, "12 ...", None), (4, "", None), (5, None, None)])
    left = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in left} == {(1, None), (2, None)}


def test_copies_go_by_row_and_not_by_id(spark, tmp_path):
    one, two, three = (" ".join(f"{w}{k}" for k in range(40)) for w in ("river", "stone", "cloud"))
    top = 2**63 - 1
    # A copy shares its id with a text of its own; a row is there twice; rows without an id are copies of each other.
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, one), (top, ""), (None, ""), (-top, "x"), (5, "x")]
    docs = stored(spark, tmp_path, [(i, text, "en") for i, text in rows])
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, docs, "").collect()
        assert sorted((r.text, r.doc_id) for r in left if r.text not in ("", "x")) == [(three, None), (one, 1), (two, 2)]
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert {(r.text, r.doc_id) for r in exact if r.text in ("", "x")} == {("", top), ("x", -top)}


def test_all_stages_on_rows_with_columns_of_their_own(spark, tmp_path):
    def prose(word, n=60):
        return " ".join(f"{word}{k}" for k in range(n))

    shared = prose("shared", 55)
    texts = {
        1: (prose("river") + "\n\n    indented = code\n" + shared, "en"),
        2: ("Other words\nfirst. " + shared + "\n\nand the\tend", None),
        3: (prose("river") + "\n\n indented = code\n" + shared, "en"),  # a copy but for spaces
        4: (prose("river") + "\n\n    indented = code\n" + shared + " more", "en"),  # nearly a copy
        5: (shared, "en"),  # nothing else in it
        6: ("12 ...", "en"), 7: (None, "en"),
        8: (prose("piedra"), "es"),
    }
    # Columns that the operators would name the same, with values of their own.
    schema = "doc_id long, text string, lang string, score string, n_words string, ids string, n_chars int, `a.b` int"
    rows = [(i, t, lang, "0.77", "w", "i", len(t or ""), i) for i, (t, lang) in texts.items()]
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = spark.read.parquet(str(tmp_path / (f"{number}" if number else "documents.parquet")))
        out = stage(spark, docs, str(tmp_path))
        assert out.schema == docs.schema
        out.write.parquet(str(tmp_path / f"{number + 1}"))
        left[name] = {r.doc_id: r for r in spark.read.parquet(str(tmp_path / f"{number + 1}")).collect()}
    assert [sorted(rows) for rows in left.values()] == [[1, 2, 3, 4, 5, 8], [1, 2, 4, 5, 8], [1, 2, 5, 8], [1, 2, 8]]
    last = left["repeated passages"]
    assert last[1].text == texts[1][0] and last[8].lang == "es" and last[2].lang in ("en", "es")
    assert last[2].text == "Other words\nfirst. and the\tend" and last[2].n_chars == len(last[2].text)
    assert all((r.score, r.n_words, r.ids, r["a.b"]) == ("0.77", "w", "i", i) for i, r in last.items())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 2, 8] and len({r.sequence_id for r in packed}) == 1


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
