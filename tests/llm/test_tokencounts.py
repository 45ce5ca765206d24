import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardmart.llm.bytepair import tokenizer_file
from cardmart.llm.tokencounts import ChunkedCounter, count_tokens

PATH = tokenizer_file(os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(PATH)
SMALL = [ChunkedCounter(PATH, 40, 14), ChunkedCounter(PATH, 1, 1), ChunkedCounter(PATH, 23, 20)]
#: Made up for the test: endings, special tokens and white space that chunk ends will cut in two.
ODD = [
    "", "a", "<|endoftext|>" * 30, "x<|endoftext|>they've  we'll 'tis <|endoftext" * 12, "a" * 900, " " * 700 + "x", "\n\n  \t x" * 90,
    "they'll've'd'm's " * 40, "日本語 один 123٤٥ ½ x² 🙂🙂 👩‍👩‍👧 é " * 25, "12345 67,89... ---- " * 40, "word " * 500 + "b" * 500 + " word" * 500,
]


def whole(text):
    return len(LIBRARY.encode(text, add_special_tokens=False))


def count(counter, text):
    return counter.count(np.frombuffer(text.encode(), np.uint8))


def test_spliced_counts_equal_those_of_whole_texts():
    for counter in SMALL:
        assert [count(counter, t) for t in ODD] == [whole(t) for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["<|endoftext|>", "'ll", "'ve", "  ", "\n", "<|", "|>", "aaaaaaaaaaaaaaaaaaaaaaaa"]), st.text(" 'abrelv1.\té日", max_size=12)), max_size=40).map("".join))
def test_any_text_counts_as_a_whole(text):
    assert {count(c, text) for c in SMALL} == {whole(text)}


def test_documents(spark):
    rows = [*enumerate(ODD), (None, "no id"), (3, ODD[3]), (99, None)]
    documents = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, n_tokens long")
    got = sorted(count_tokens(documents, PATH, 512, 64, 16).collect(), key=str)
    want = [(k, len((t or "").encode()), whole(t or ""), whole(t or "") > 512) for k, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(documents.limit(0), PATH, 512).count() == 0
