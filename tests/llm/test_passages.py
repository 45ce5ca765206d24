import hashlib
import random

from cardmart.llm.passages import WINDOW, deduplicate_passages, repeated_passage_digests


def brute_force(rows):
    """(removed bytes, runs, digest of the rest) of each document, by a set of all earlier windows."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        data = text.encode()
        starts = range(len(data) - WINDOW + 1)
        gone = set()
        for k in starts:
            if data[k : k + WINDOW] in seen:
                gone.update(range(k, k + WINDOW))
        seen.update(data[k : k + WINDOW] for k in starts)
        out[key] = (len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    return out


def test_same_as_a_set_of_all_windows(spark):
    draw = random.Random(6)
    text = lambda n, letters: "".join(draw.choices(letters, k=n))
    pool = [text(draw.randint(30, 400), "ab é\n") for _ in range(12)] + ["x" * 300, "xy" * 120]
    rows = []
    for k in range(150):
        parts = [draw.choice([text(draw.randint(0, 90), "abcdefg "), (p := draw.choice(pool)), p[draw.randrange(40) :], p[: draw.randint(20, 200)]]) for _ in range(draw.randint(0, 7))]
        rows.append((draw.randrange(10**6) * 200 + k, "".join(parts)))
    documents = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, block string")
    expected = brute_force(rows)
    for block_bytes in (3000, 1 << 20):
        got = repeated_passage_digests(documents, block_bytes).collect()
        assert {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected
        assert all(r.n_bytes == len(t.encode()) for r in got for k, t in rows if k == r.doc_id)


def test_odd_rows(spark):
    passage = "ñ this passage is longer than fifty bytes, and two documents have it ñ"
    rows = [(2, "before " + passage + " after"), (1, passage), (1, passage), (3, None), (4, ""), (None, passage), (None, "alone " * 20), (None, "alone " * 20)]
    documents = spark.createDataFrame([(*r, "fr") for r in rows], "doc_id long, text string, lang string")
    got = deduplicate_passages(documents).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted([("1", passage), ("1", passage), ("2", "before  after"), ("3", "None"), ("4", ""), ("None", ""), ("None", "alone " * 20), ("None", "alone " * 20)])
    assert repeated_passage_digests(documents.limit(0)).count() == 0
