import random

from cardmart.llm.lines import LEAST_WORDS, deduplicate_lines


def one_word_apart(a, b):
    """Whether two word lists differ by one inserted, dropped or replaced word at most."""
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k + 1 :] == b[k + 1 :]


def brute_force(rows):
    seen, out = [], {}
    for key, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            near = [w for w in seen if w == words or min(len(w), len(words)) >= LEAST_WORDS and one_word_apart(words, w)]
            if not words or not near:
                kept.append(line)
            seen.append(words)
        out[key] = "\n".join(kept)
    return out


def test_same_as_comparing_every_pair_of_lines(spark):
    draw = random.Random(8)
    pool = [[draw.choice("ab") + draw.choice("xyz") for _ in range(draw.randint(5, 12))] for _ in range(25)]

    def line():
        words = list(draw.choice(pool))
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            k = draw.randrange(len(words))
            draw.choice([lambda: words.pop(k), lambda: words.insert(k, "ax"), lambda: words.__setitem__(k, "By")])()
        return draw.choice([" ", "  "]).join(words)

    rows = [(k, "\n".join(line() for _ in range(draw.randint(0, 6)))) for k in range(120)]
    documents = spark.createDataFrame([(k, "keep", t, 5) for k, t in rows], "doc_id long, block string, text string, lines int")
    expected = brute_force(rows)
    for block_bytes in (700, 1 << 20):
        got = deduplicate_lines(documents, block_bytes=block_bytes).collect()
        assert {r.doc_id: r.text for r in got} == expected
        assert all(r.block == "keep" and r.lines == t.count("\n") + 1 for r in got for k, t in rows if k == r.doc_id)
        assert sum(r.removed_lines for r in got) > 50


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Home | About\n\nfirst text"), (2, "home |  about\n\nsecond text"), (3, "Home | Contact\n \nsecond text\n}\n}")]
    got = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {1: (rows[0][1], 0), 2: ("\nsecond text", 1), 3: ("Home | Contact\n \n}", 2)}


def test_odd_rows(spark):
    line = "the quick brown fox jumps over the lazy dog again"
    rows = [(1, None), (2, ""), (3, line), (3, line), (None, line + "\nnew"), (4, "\n\n"), (5, ("w%d " * 30000) % tuple(range(30000)))]
    got = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in got if r.doc_id != 5 and r.text is not None) == [("2", ""), ("3", line), ("3", line), ("4", "\n\n"), ("None", "new")]
    assert len(got) == len(rows)
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
