import hashlib

import pytest

from cardmart.llm.manifest import verified_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """(root, each node's siblings on the way up), all levels in plain lists."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            start = p // 16 * 16
            paths[k].append((nodes[start:p], nodes[p + 1 : start + 16]))
        nodes, at = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], paths


def expected(rows):
    """rows: (doc_id, source, lang, n_chars, text, received)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:5])))
        trees[name] = climb([leaf_of(r[:5]) for r in groups[name]])
    root, above = climb([trees[n][0] for n in names])
    out = []
    for name, upper in zip(names, above):
        for row, path in zip(groups[name], trees[name][1]):
            node = leaf_of((*row[:4], row[5]))
            for left, right in path + upper:
                node = digest("".join(left + [node] + right))
            proof = digest("".join("".join(a + b) for a, b in path + upper))
            out.append((row[0], leaf_of(row[:5]), trees[name][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 2], [16, 17, 256, 257, 1], [5000] + [1] * 20])
def test_equals_a_tree_in_plain_lists(spark, sizes):
    names = [None, "", "é", "z", "web"] + [f"s{k}" for k in range(30)]
    rows = [(7 * k % 10007 - 3, names[g], "en" if k % 3 else None, k, f"Text {k} ü" if k % 11 else None) for g, n in enumerate(sizes) for k in range(n)]
    rows += [rows[0], (None, names[0], None, None, "no id")]
    rows = [(*r, r[4].lower() if r[4] and r[3] is not None and r[3] % 5 == 0 else r[4]) for r in rows]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, received string, tree string")
    got = verified_manifest(table, "received").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_an_empty_table_and_nothing_changed(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert verified_manifest(spark.createDataFrame([], schema)).count() == 0
    assert verified_manifest(spark.createDataFrame([(1, "a", "en", 1, "X")], schema)).first().verified
