import random

import numpy as np
import pytest

from cardmart.llm import near_duplicates
from cardmart.llm.near_duplicates import RUN_WORDS, _marked, are_near, banded_distances, drop_near_duplicates, near_duplicate_classes, order_sketches
from cardmart.llm.textbytes import Words, shingles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def edited(draw, words, edits):
    words = list(words)
    for _ in range(min(edits, len(words) - 1)):
        k = draw.randrange(len(words))
        draw.choice([lambda: words.pop(k), lambda: words.insert(k, draw.choice("pqrs") * 3), lambda: words.__setitem__(k, "new")])()
    return words


def test_banded_alignment_equals_the_full_table():
    draw = random.Random(1)
    pairs = []
    for _ in range(300):
        a = [draw.randrange(4) for _ in range(draw.randint(0, 40))]
        b = edited(draw, a, draw.randint(0, 9)) if a and draw.random() < 0.7 else [draw.randrange(4) for _ in range(draw.randint(0, 40))]
        pairs.append((a, [hash(x) % 97 if isinstance(x, str) else x for x in b]))
    arrays = [(np.array(a, np.int64), np.array(b, np.int64)) for a, b in pairs]
    exact = np.array([distance(a, b) for a, b in pairs])
    for band in (1, 5, 50):
        got = banded_distances(arrays, band)
        assert (got[exact <= band] == exact[exact <= band]).all() and (got[exact > band] > band).all()
    assert are_near(arrays).tolist() == [d <= int(0.2 * max(len(a), len(b)) + 1e-9) for d, (a, b) in zip(exact, pairs)]


def test_copies_are_found_and_others_stay(spark):
    draw = random.Random(2)
    new = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    passage, rows, group = new(60), [], {}
    for k in range(60):
        words = new(draw.choice([12, 60, 300, 900]))
        for copy in range(draw.choice([1, 1, 2, 6])):
            number = len(rows) * 7 % 1009
            rows.append((number, " ".join(edited(draw, words, len(words) // 80 if copy else 0)).title()))
            group[number] = k
    for _ in range(30):  # these share half of their text, in the same order, and are no copies
        number = len(rows) * 7 % 1009
        rows.append((number, " ".join(passage + new(60))))
        group[number] = number + 10_000
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int")
    least = {}
    for number, g in group.items():
        least[g] = min(number, least.get(g, number))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()} == {n: least[g] for n, g in group.items()}
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_chains_of_edits_are_one_class(spark):
    draw = random.Random(3)
    new = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    numbers = draw.sample(range(10_000), 30 * 16)
    rows, least = [], {}
    for k in range(30):
        words, own = new(200), numbers[k * 16 : k * 16 + 16]
        for step, number in enumerate(own):
            # each version replaces eight more words, so that the first and the last have few in common
            words = words[: step * 8] + new(8) + words[step * 8 + 8 :]
            rows.append((number, " ".join(words)))
            least[number] = min(own)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()} == least


def sketches(words):
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    found = Words(data, np.array([0, len(data)]))
    return order_sketches(_marked(*shingles(found.hashes(), found.first, RUN_WORDS)))


def rewritten(draw, words, changes, allowed):
    """``words`` with this many replaced, one at a time, where ``allowed`` accepts the sketches that come of it."""
    words, places = list(words), draw.sample(range(len(words)), len(words))
    for k in places:
        if not changes:
            break
        old, words[k] = words[k], "".join(draw.choices("klmnopqrst", k=6))
        if allowed(sketches(words)):
            changes -= 1
        else:
            words[k] = old
    assert not changes
    return words


def classes_of(spark, texts):
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    return {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()}


def test_different_texts_with_the_same_sketches_hide_no_link(spark):
    draw = random.Random(4)
    z = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(800)]
    own = sketches(z)
    same = lambda other: (other == own).all()
    texts = {1: rewritten(draw, z, 240, same), 2: rewritten(draw, z, 240, same), 3: z, 4: rewritten(draw, z, 5, same)}
    assert classes_of(spark, texts) == {1: 1, 2: 2, 3: 3, 4: 3}


def test_a_text_with_links_still_meets_those_without(spark):
    draw = random.Random(9)
    z = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(800)]
    own = sketches(z)
    # one sketch of ``linked`` is new, and ``other`` has just that one: it is near ``linked`` and never meets ``z``
    linked = next(t for t in (rewritten(draw, z, 1, lambda _: True) for _ in range(10_000)) if (sketches(t) != own).sum() == 1)
    new = int(np.flatnonzero(sketches(linked) != own)[0])
    other = linked
    while np.isin(sketches(other), own).any():
        shared = np.isin(sketches(other), own).sum()
        other = rewritten(draw, other, 1, lambda s: s[new] == sketches(linked)[new] and np.isin(s, own).sum() < shared)
    assert sum(a != b for a, b in zip(other, linked)) < 150
    same = lambda s: (s == own).all()
    texts = {1: rewritten(draw, z, 240, same), 2: rewritten(draw, z, 240, same), 3: other, 4: linked, 5: rewritten(draw, z, 40, same)}
    assert classes_of(spark, texts) == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3}


def test_many_texts_that_share_a_sketch_all_meet(spark):
    draw = random.Random(6)
    z = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(800)]
    own = sketches(z)
    same = lambda other: (other == own).all()
    texts = {k: rewritten(draw, z, 240, same) for k in range(80)}
    texts |= {100 + k: rewritten(draw, texts[k], 5, same) for k in range(0, 80, 9)}
    assert classes_of(spark, texts) == {k: k % 100 for k in texts}


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (9, " \n"), (1, "two words"), (2, "two WORDS"), (3, "two word"), (None, "two words"), (7, "x " * 20_000), (8, "x " * 20_001)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()} == {5: 4, 4: 4, 9: 4, 1: 1, 2: 1, 3: 3, 7: 7, 8: 7}
    assert drop_near_duplicates(documents).count() == 5
    assert near_duplicate_classes(documents.limit(0)).count() == 0


@pytest.mark.parametrize("share, least", [(0.02, 100), (0.05, 97), (0.1, 90), (0.2, 30)])
def test_most_texts_with_few_edits_meet(spark, share, least):
    """Links between made-up texts and edited copies, against aligning all pairs."""
    draw = random.Random(int(share * 100))
    texts = []
    for _ in range(100):
        words = [draw.randrange(3000) for _ in range(draw.randint(60, 400))]
        texts.append(words)
        edited = list(words)
        for k in draw.sample(range(len(words)), int(share * len(words))):
            edited[k] = draw.randrange(3000, 4000)
        texts.append(edited)
    documents = spark.createDataFrame([(k, " ".join(f"w{w}" for w in t)) for k, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()}
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    near = {p for p, n in zip(pairs, are_near([(np.array(texts[a]), np.array(texts[b])) for a, b in pairs])) if n}
    found = {p for p in pairs if classes[p[0]] == classes[p[1]]}
    assert len(near) == 100 and found <= near and len(found) >= least


def test_steps_do_not_grow_with_the_texts_that_share_a_sketch(spark):
    """Texts of one passage and the same other words, in orders of their own: Spark's driver remembers every job."""
    draw = random.Random(6)
    passage, others = (["".join(draw.choices(letters, k=5)) for _ in range(50)] for letters in ("abcdefghij", "klmnopqrst"))
    texts = [passage + draw.sample(others, 50) for _ in range(300)]
    jobs = []
    for count in (60, 300):
        spark.sparkContext.setJobGroup(f"near duplicates of {count}", "")
        try:
            assert classes_of(spark, dict(enumerate(texts[:count]))) == {k: k for k in range(count)}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"near duplicates of {count}")))
    assert jobs[1] <= jobs[0] + 5, jobs


def test_different_texts_with_a_passage_in_common_are_not_aligned(spark, monkeypatch):
    draw = random.Random(8)
    passage, others = (["".join(draw.choices(letters, k=5)) for _ in range(n)] for letters, n in (("abcdefghij", 30), ("klmnopqrst", 400)))
    texts = {k: passage + draw.choices(others, k=50) for k in range(300)}
    texts |= {1000 + k: texts[k][:-1] + ["new"] for k in range(0, 300, 50)}
    counts, linked = [], near_duplicates._linked

    def counted(pairs, words):
        counts.append(pairs.count())
        return linked(pairs, words)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    assert classes_of(spark, texts) == {k: k % 1000 for k in texts}
    assert sum(counts) < 50, counts


def test_signatures_never_rule_out_near_texts():
    draw = random.Random(10)
    for _ in range(200):
        a = [draw.randrange(60) for _ in range(draw.randint(1, 300))]
        b = [hash(x) % 60_000 if isinstance(x, str) else x for x in edited(draw, a, draw.randint(0, 40))]
        one, other = near_duplicates.parities(np.array(a + b, np.uint16), np.array([0, len(a), len(a) + len(b)]))
        assert np.bitwise_count(np.bitwise_xor(one, other).view(np.uint64)).sum() <= 2 * distance(a, b) - abs(len(a) - len(b))


def test_a_split_copies_only_ids_for_each_word(spark, monkeypatch):
    split, seen = near_duplicates._split, []
    monkeypatch.setattr(near_duplicates, "_split", lambda members, *rest: seen.append(members.columns) or split(members, *rest))
    texts = [(1, "one two three four five six"), (2, "one two three four five six seven")]
    classes = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, classes.collect())) == [(1, 1), (2, 1)]
    assert seen == [["sketch", "doc_id", "group", "within"]]
