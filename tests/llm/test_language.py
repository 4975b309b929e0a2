import itertools
import os
import tracemalloc

import numpy as np

from shopflow.llm.language import (Model, best_labels, document_languages, identify,
                                   keep_known_languages, learn)

# Made-up sentences in real languages of three scripts.
TEXTS = {"en": "the weather was good and they went to the river with their children",
         "de": "das wetter war schön und sie gingen mit ihren kindern zum fluss hinunter",
         "ru": "погода была хорошая и они пошли к реке вместе со своими детьми",
         "el": "ο καιρός ήταν καλός και πήγαν στο ποτάμι με τα παιδιά τους"}


def test_best_labels_equal_trying_every_labelling():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = rng.integers(0, 6, 4)
        starts = np.cumsum(lengths) - lengths
        scores = rng.normal(size=(lengths.sum(), 3)).astype("f4")
        got = best_labels(scores, starts, lengths, 0.8)

        def value(path, own):
            return sum(own[i, k] for i, k in enumerate(path)) - 0.8 * sum(
                a != b for a, b in zip(path, path[1:]))
        for s, n in zip(starts, lengths):
            own = scores[s:s + n]
            best = max(value(p, own) for p in itertools.product(range(3), repeat=int(n)))
            assert abs(value(got[s:s + n].tolist(), own) - best) < 1e-4


def test_spans_scripts_and_odd_rows(spark):
    rows = [(i, t, k, 1) for i, (k, t) in enumerate(TEXTS.items())] + [(9, None, "en", 1)]
    schema = "doc_id long, text string, lang string, score int"
    model = learn(spark.createDataFrame(rows, schema))
    assert model.languages == ["de", "el", "en", "ru"]
    mixed = f"{TEXTS['en']} {TEXTS['ru']} {TEXTS['de']}"
    new = spark.createDataFrame([(1, mixed, None, 1), (2, None, None, 1), (3, " 12 -- ", None, 1),
                                 (4, "", None, 1), (5, "中文", None, 1),
                                 (6, "und sie gingen " * 30_000, "en", 1)], schema)
    got = {r.doc_id: r for r in identify(new, model).collect()}
    assert [s["lang"] for s in got[1].spans] == ["en", "ru", "de"]
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3
    assert got[5].lang_pred in model.languages
    assert (got[6].lang_pred, got[6].score) == ("de", 1.0) and got[6].lang == "en"
    assert identify(new.limit(0), model).count() == 0
    assert isinstance(learn(new.limit(0)), Model)


def test_scoring_many_words_holds_few_of_their_ngrams():
    rng = np.random.default_rng(3)
    model = Model(["a", "b"], rng.normal(size=(1 << 16, 2)), np.zeros((16, 2)))
    words = [b"word%d" % i for i in range(300_000)]
    tracemalloc.start()
    scores = model.word_scores(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    for i in (0, 49_999, 50_000, 299_999):
        assert (scores[i] == model.word_scores([words[i]])[0]).all()


def test_without_any_stated_language_only_texts_without_letters_go(spark):
    texts = [*TEXTS.values(), None, "", " 12 -- "]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(docs).collect()) == [0, 1, 2, 3]


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert len(rows) > 200
    assert (rows.lang_pred == rows.lang).mean() > 0.97
