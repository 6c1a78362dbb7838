from daycast.llm import corpus


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    passage = " ".join(f"passage{i}" for i in range(40))
    item = " ".join(f"question{i}" for i in range(20))
    clean = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(6)]
    texts = {0: clean[0], 1: clean[0], 2: clean[1] + " " + passage, 3: clean[2] + "\n" + passage, 4: passage, 5: item, 6: clean[3], 7: None, 8: "12 34", 9: clean[4], 10: clean[5]}
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or ""), i) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars int, size int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    known = corpus.keep_known_languages(spark, docs, str(tmp_path))
    assert ids(known) == [0, 1, 2, 3, 4, 5, 6, 9, 10] and known.columns == docs.columns
    single = corpus.keep_one_of_near_copies(spark, known, str(tmp_path))
    assert ids(single) == [0, 2, 3, 4, 5, 6, 9, 10] and single.columns == docs.columns
    cut = corpus.cut_repeated_passages(spark, single, str(tmp_path))
    assert ids(cut) == [0, 2, 3, 5, 6, 9, 10] and cut.columns == docs.columns
    assert {r.doc_id: r.text.strip() for r in cut.collect()}[3] == clean[2]
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    kept = corpus.drop_contaminated(spark, cut, str(tmp_path))
    assert ids(kept) == [0, 2, 3, 6, 9, 10] and kept.columns == docs.columns
    mixed = corpus.mix_sources(spark, kept, str(tmp_path)).collect()
    assert all(len(r.text.split()) == r.taken for r in mixed)
    sizes = {r.doc_id: len(r.text.split()) for r in kept.collect()}
    for source, target in {(r.source, r.target) for r in mixed}:
        assert abs(sum(r.taken for r in mixed if r.source == source) - target) <= 0.5
    assert abs(sum(r.taken for r in mixed) - 1.5 * sum(sizes.values())) <= 1


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for stage in (corpus.keep_known_languages, corpus.keep_one_of_near_copies, corpus.cut_repeated_passages, corpus.drop_contaminated, corpus.mix_sources):
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_documents_without_id_and_clashing_columns(spark):
    rows = [(None, "one text of some words", 7), (None, "quite another text with more words", 8), (None, "one text of some words", 9), (3, "a third text, unlike both", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = corpus.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = kept.collect()
    assert sorted(r.text for r in got) == sorted({text for _, text, _ in rows}) and {r._row for r in got} <= {7, 8, 9, 1}
