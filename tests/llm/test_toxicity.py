import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardmart.llm.jobs import toxicity_scores
from cardmart.llm.toxicity import best_threshold, column_features, fit, score_documents, train


def made_up(draw, toxic, stems):
    """Made-up prose; toxic texts hold a few words of given stems anywhere."""
    words = ["".join(draw.choices("abcdeiou", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 300))]
    for _ in range(draw.randint(1, 3) if toxic else 0):
        words.insert(draw.randrange(len(words)), draw.choice(stems) + "".join(draw.choices("abcdeiou", k=3)))
    return " ".join(words)


def test_finds_words_never_met_by_their_stems(spark):
    draw = random.Random(5)
    rows = [(k, made_up(draw, k % 4 == 0, ["zurgh", "wykk"]), "en" if k % 3 else "fr", int(k % 4 == 0)) for k in range(1500)]
    rows += [(2000, None, "en", 1), (2001, "", None, 0), (2002, "ab " * 40_000 + " zurghabc", "de", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    classifier = fit(table.drop("toxic").where("doc_id % 5 > 0"), table.select("doc_id", "toxic"), 400)
    got = {r.doc_id: r for r in score_documents(table.drop("toxic"), classifier, "doc_id", "lang").collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held = [(got[k], t) for k, _, _, t in rows if k % 5 == 0 and k < 2000]
    assert np.mean([r.toxic == bool(t) for r, t in held]) > 0.95
    assert np.mean([(r.score >= 0.5) == bool(t) for r, t in held]) > 0.95
    assert got[2002].score > got[2001].score


def test_scores_do_not_depend_on_neighbouring_texts():
    texts = ["a b c", "", "d", "zurgh e f g", " "]
    features = [f[a:b] for _, _, f, first in column_features(pa.array(texts)) for a, b in zip(first, first[1:])]
    network = train(features, np.array([0, 0, 0, 1, 0]))
    together = np.concatenate([network.scores(f, first) for _, _, f, first in column_features(pa.array(texts))])
    alone = [network.scores(f, first)[0] for t in texts for _, _, f, first in column_features(pa.array([t]))]
    assert np.allclose(together, alone)


def test_thresholds_hold_at_the_true_share_of_toxic_texts(spark):
    draw = random.Random(7)
    rows = []
    for k in range(6000):
        toxic = k % 40 == 0
        # made-up words: all toxic texts and a tenth of the others have the first, only toxic ones the second
        stems = (["zurgh"] if toxic or k % 10 == 1 else []) + (["wykk"] if k % 80 == 0 else [])
        words = ["".join(draw.choices("abcdeiou", k=5)) for _ in range(30)]
        rows.append((k, " ".join(words + [s + "abc" for s in stems]), "en", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    classifier = fit(table.drop("toxic"), table.select("doc_id", "toxic"), 120)
    marked = [rows[r.doc_id][3] for r in score_documents(table.drop("toxic"), classifier, "doc_id").where("toxic").collect()]
    assert sum(marked) >= 60 and np.mean(marked) > 0.8


def test_thresholds_and_empty_tables(spark):
    assert best_threshold(np.array([0.9, 0.7, 0.2]), np.array([1, 1, 0]), np.array([5, 1, 100])) == pytest.approx(0.45)
    assert best_threshold(np.array([0.9, 0.7, 0.7]), np.array([1, 1, 0]), np.array([5, 1, 100])) == pytest.approx(0.8)
    assert best_threshold(np.array([0.9, 0.7, 0.2]), np.array([1, 1, 0])) == pytest.approx(0.45)
    assert best_threshold(np.array([0.3, 0.3]), np.array([1, 1])) == 0.5
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert score_documents(empty, fit(empty, empty), "doc_id").count() == 0


def test_held_out_labels_teach_nothing(spark, tmp_path):
    draw = random.Random(11)
    rows = [(k, made_up(draw, k % 4 == 0, ["zurgh", "wykk"]), "en") for k in range(4000)]
    scores = []
    for turned in (0, 1):
        folder = tmp_path / str(turned)
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
        labels = [(k, int(k % 4 == 0) ^ (turned if zlib.crc32(str(k).encode()) % 5 == 0 else 0)) for k, _, _ in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: (r.score, r.toxic) for r in toxicity_scores(spark, str(folder)).collect()})
    assert scores[0] == scores[1]
