import math
import random
from collections import Counter

import pytest

from cardmart.llm import quality
from cardmart.llm.quality import ORDER, discounts, judge_quality, perplexities


def kneser_ney(texts):
    """p(text's runs) by the textbook formulas, over dictionaries."""
    runs = lambda t: [(b" " * (ORDER - 1) + t)[k : k + ORDER] for k in range(len(t))]
    levels = {ORDER: Counter(r for t in texts for r in runs(t))}
    for k in range(ORDER - 1, 0, -1):
        levels[k] = Counter(r[1:] for r in levels[k + 1])
    taken = {k: discounts(*(sum(c == n for c in level.values()) for n in (1, 2, 3, 4))) for k, level in levels.items()}

    def p(run):
        if not run:
            return 1 / 256
        level, gone = levels[len(run)], taken[len(run)]
        after = [c for r, c in level.items() if r[:-1] == run[:-1]]
        if not after:
            return p(run[1:])
        c = level.get(run, 0)
        own = c - gone[min(c, 3) - 1] if c else 0
        return (own + sum(gone[min(x, 3) - 1] for x in after) * p(run[1:])) / sum(after)

    known = {}
    return lambda t: 2 ** (-sum(math.log2(known.setdefault(r, p(r))) for r in runs(t)) / max(1, len(t)))


def test_same_as_the_formulas(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices(["ab", "é", "n", "qu"], k=3))
    rows = [(k, " ".join(word() for _ in range(draw.randint(0, 12))), draw.choice(["en", "fr", None]), k % 3 > 0) for k in range(60)]
    rows += [(100, "@@ ## %% 12 zz", "en", False), (101, None, "de", None), (102, "", "de", False)]
    documents = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, trusted boolean, perplexity double")
    expected = kneser_ney([t.encode() for _, t, _, trusted in rows if trusted])
    for block_bytes in (300, 1 << 20):
        got = {r.doc_id: r.perplexity for r in perplexities(documents.fillna(False, ["trusted"]), block_bytes).collect()}
        assert got == pytest.approx({k: expected((t or "").encode()) for k, t, _, _ in rows})
    judged = {r.doc_id: r for r in judge_quality(documents, documents.where("trusted"), 1.0).collect()}
    assert len(judged) == len(rows) and all(judged[k].keep for k, _, _, trusted in rows if trusted)
    assert not judged[100].keep and judged[101].keep


def test_tables_without_trusted_text(spark):
    documents = spark.createDataFrame([(1, "abc", "en", None), (2, None, None, False)], "doc_id long, text string, lang string, trusted boolean")
    assert [r.keep for r in judge_quality(documents, documents.where("trusted")).collect()] == [True, True]
    assert judge_quality(documents.limit(0), documents).count() == 0


def test_learns_from_every_trusted_document(spark):
    # ids far apart and below zero as well
    texts = spark.range(-100, 20_400).selectExpr("id * 7 as doc_id", "concat('w', id % 50) as text", "'en' as lang", "id % 40 <> 0 as good")
    good = texts.where("good")
    expected = perplexities(texts.withColumnRenamed("good", "trusted")).select("doc_id", "perplexity").collect()
    got = judge_quality(texts.drop("good"), good).select("doc_id", "perplexity").collect()
    assert dict(map(tuple, got)) == pytest.approx(dict(map(tuple, expected)))


@pytest.mark.parametrize("bitmaps", [0, 100])
def test_marks_exactly_the_trusted(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(quality, "BROADCAST_BITMAPS", bitmaps)
    ids = [-40_000, -32_768, -1, 0, 1, 7, 8, 9, 32_768, 32_769, 1 << 40]
    documents = spark.createDataFrame([(k,) for k in [*ids, *(k + 2 for k in ids), None]], "doc_id long")
    marked = quality.mark_trusted(documents, spark.createDataFrame([(k,) for k in ids], "doc_id long")).collect()
    assert len(marked) == 2 * len(ids) + 1 and all(r.trusted == (r.doc_id in ids) for r in marked)
