import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cardmart.llm.bytepair import tokenizer_file
from cardmart.llm.packing import Limits, pack_documents, pack_examples

PATH = tokenizer_file(os.environ["TOKENIZER_DIR"])


def check(spark, rows, limits):
    """Every id lies in exactly one piece, and sequences have no gaps; returns the padding and the tokens."""
    library = Tokenizer.from_file(PATH)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, length string").repartition(3)
    pieces = pack_documents(documents, PATH, limits).collect()
    ids = {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in rows}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[p.doc_id]))
    assert by_document.keys() == ids.keys()
    for key, parts in by_document.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.length > 0
            at += p.length
        assert at == len(ids[key])
    padding = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= limits.tokens and len(parts) <= limits.segments
        padding += 0 if at & (at - 1) == 0 else limits.tokens - at
    return padding, sum(map(len, ids.values()))


def test_documents_fill_sequences_without_padding(spark):
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choices(["the", "cat", "Straße", "9", "xylophone"], k=draw.choice([0, 1, 5, 80, 900, 5000])))) for k in range(150)]
    padding, _ = check(spark, [*rows, (900, None), (901, "")], Limits())
    assert padding == 0


def test_limits_on_segments_hold(spark):
    check(spark, [(k, "a") for k in range(50)], Limits(tokens=64, segments=4, loss_tokens=64))
    check(spark, [(k, "a b c " * k) for k in range(50)], Limits(tokens=64, segments=8, loss_tokens=40))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, PATH).count() == 0


def test_examples_stay_whole_within_every_limit(spark):
    draw = random.Random(7)
    rows = [(k, n := draw.randint(1, 900), draw.randint(0, n), 0) for k in range(3000)] + [(5000, 5000, 10, 0), (None, None, None, 0)]
    limits = Limits(2048, 8, 900)
    packed = pack_examples(spark.createDataFrame(rows, "example_id long, n_tokens int, n_loss int, offset int").repartition(2), limits).collect()
    assert sorted(str(p.example_id) for p in packed) == sorted(str(r[0]) for r in rows)
    sequences = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append(p)
    for parts in sequences.values():
        if parts[0].example_id != 5000:
            assert sum(p.n_tokens for p in parts) <= 2048 and len(parts) <= 8 and sum(p.n_loss for p in parts) <= 900
    needed = max(sum(r[1] or 0 for r in rows) / 2048, sum(r[2] or 0 for r in rows) / 900, len(rows) / 8)
    assert len(sequences) < 1.1 * needed + 4
