import hashlib
import random

import numpy as np
import pyarrow as pa

from cardmart.llm.fingerprints import compare_with_edits, containment, fingerprint_documents, fingerprints, likeness, read, written


def some_words(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


def share(a, b):
    """The exact share of five-word runs that two texts have in common."""
    runs = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.lower().split()) else set() for t in (a, b)]
    return len(runs[0] & runs[1]) / max(1, len(runs[0] | runs[1]))


def test_likeness_and_containment_are_near_the_exact_shares():
    draw = random.Random(3)
    long, other = some_words(draw, 6000), some_words(draw, 3000)
    part = " ".join(long.split()[1000:3000])
    a, b, c = fingerprints(pa.array([long, part, other + " " + part]))
    assert abs(containment(b, a) - 1) < 0.02 and containment(a, b) < 0.45
    assert abs(likeness(b, c) - share(part, other + " " + part)) < 0.08
    assert np.array_equal(read(written(a)), a)


def test_short_texts_are_compared_exactly():
    draw = random.Random(5)
    for _ in range(200):
        first = some_words(draw, draw.randint(0, 19))
        second = " ".join(first.split()[: draw.randint(0, 19)] + some_words(draw, draw.randint(0, 5)).split())
        if len(second.split()) < 20:
            assert likeness(*fingerprints(pa.array([first, second]))) == (share(first, second) if first or second else 1.0)


def test_every_document_meets_the_next_one(spark):
    draw = random.Random(4)
    rows = [(k * 3, some_words(draw, draw.choice([0, 1, 4, 30, 300]))) for k in range(60)] + [(1000, None), (1001, "Él é ñandú 🙂 " * 9)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, range string").repartition(4)
    ordered = sorted(((k, t or "") for k, t in rows), reverse=True)
    expected = {k: t[: len(t) - len(t) // 3] + ordered[(n + 1) % len(ordered)][1][: len(t) // 3] for n, (k, t) in enumerate(ordered)}
    for block_bytes in (500, 1 << 30):
        got = {r.doc_id: r for r in compare_with_edits(documents, block_bytes).collect()}
        assert len(got) == len(rows)
        for n, (key, text) in enumerate(ordered):
            row = got[key]
            assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(expected[key].encode()).hexdigest())
            assert row.near_edited == likeness(*fingerprints(pa.array([text, expected[key]])))
            assert row.near_next == likeness(*fingerprints(pa.array([text, ordered[(n + 1) % len(ordered)][1]])))


def test_odd_tables(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "no id"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert compare_with_edits(documents).count() == 4
    assert len({r.fingerprint for r in fingerprint_documents(documents).collect()}) == 3
    alone = compare_with_edits(spark.createDataFrame([(5, "one text alone here now")], "doc_id long, text string")).first()
    assert alone.near_next == 1.0
