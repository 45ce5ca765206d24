import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.periodic import periodic_runs, runs_of, text_runs


def plain_runs(words):
    """All runs by trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        k = 0
        while k < n - period:
            if words[k] != words[k + period]:
                k += 1
                continue
            end = k
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - k
            if length >= max(6, 4 * period):
                found.setdefault((k, length), period)
            k = end
    return sorted((s, n, p) for (s, n), p in found.items())


def by_text(texts):
    first = np.cumsum([0, *map(len, texts)])
    return [list(map(tuple, r.tolist())) for r in text_runs(np.array([w for t in texts for w in t], np.uint64), first)]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 7)), max_size=6).map(lambda parts: [w for unit, times in parts for w in unit * times]), min_size=1, max_size=4))
def test_finds_what_trying_every_period_finds(texts):
    assert by_text(texts) == [plain_runs(t) for t in texts]
    for t in texts:
        assert list(map(tuple, runs_of(np.array(t)).tolist())) == plain_runs(t)


def test_long_periods_between_other_words():
    draw = random.Random(3)
    texts = []
    for period in (1, 7, 64, 65, 300):
        unit = [draw.randrange(50) for _ in range(period)]
        texts.append([draw.randrange(400) for _ in range(200)] + unit * 5 + unit[: period // 2] + [draw.randrange(400) for _ in range(99)])
    assert by_text(texts) == [plain_runs(t) for t in texts]
    assert by_text([[5] * 3000]) == [[(0, 3000, 1)]]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents(spark):
    rows = [(1, " a b\ta b a\nb a b c "), (2, None), (3, ""), (None, "x x x x x x"), (1, "é é é é é é b b b b b b"), (4, "A a A a A a a"), (5, "word " * 50_000)]
    documents = spark.createDataFrame([(*r, "-") for r in rows], "doc_id long, text string, start string")
    got = {(r.doc_id, r.n_runs): tuple(r)[2:] for r in periodic_runs(documents).collect()}
    empty = (None, None, None, None, sha(""), sha(""))
    assert got == {
        (1, 1): (0, 8, 2, 4000, sha("0,8,2\n"), sha("a b c")), (2, 0): empty, (3, 0): empty, (None, 1): (0, 6, 1, 6000, sha("0,6,1\n"), sha("x")),
        (1, 2): (0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("é b")), (4, 0): (None, None, None, None, sha(""), sha("A a A a A a a")),
        (5, 1): (0, 50_000, 1, 50_000_000, sha("0,50000,1\n"), sha("word")),
    }
    assert periodic_runs(documents.limit(0)).count() == 0
