import random

from daycast.llm import language

# Made-up text: syllables typical of each of three invented languages.
SYLLABLES = {"aa": ["the", "tion", "ing", "er"], "bb": ["sch", "ung", "ü", "ei"], "cc": ["жи", "до", "ка", "ра"]}


def sentence(lang, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(4, 80)))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(lang, rng), lang, f"s{i}") for i in range(360) for lang in [list(SYLLABLES)[i % 3]]]
    odd = [(900, None, "aa", ""), (901, "", "bb", ""), (902, "123 !? …", None, ""), (903, "thetion " * 20_000, None, ""), (904, "ж", None, None), (None, rows[0][1], None, None), (0, rows[0][1], "aa", "s0")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string").repartition(3)
    reader = language.train_reader(docs.filter("doc_id < 240"), documents=60, steps=120)
    assert reader.languages == list(SYLLABLES)
    got = language.identify(docs, reader)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = {r.doc_id: r for r in got.collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in rows[240:]) >= 118
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert found[904].lang_pred in SYLLABLES and found[None].score == found[0].score
    assert all(0 <= r.score <= 1 for r in found.values()) and found[900].text is None


def test_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train_reader(docs) is None
    assert [r.lang_pred for r in language.identify(docs, None).collect()] == ["und"]
    assert language.identify(docs.limit(0), None).collect() == []
