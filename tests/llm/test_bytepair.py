import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardmart.llm.bytepair import (
    Decoder,
    decode_documents,
    encode_column,
    encode_documents,
    merge_list,
    merging_encoder,
    round_trip_digests,
    tokenizer_file,
)

PATH = tokenizer_file(os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(PATH)
#: Made up for the test: endings, white space of many kinds, special tokens, digits, scripts and signs.
ODD = [
    "", " ", "a", "it's we'll I'd 'tis they've can't 'S '", "x 's y\n't''s'street'", "  two  spaces \n\n and\tlines  ", "end    wide　x  ",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>'s", "<|endoftext|", "日本語 один 123٤٥ ½ x²", "\x1c\x1f\x85 a\x00b", "🙂🙂 👩‍👩‍👧 é", "word " * 3000, "a" * 3000, "'", "a'", "l'l", "'r", "'re", "\r\n \r\n",
]


def ours(texts):
    out = []
    for _, _, ids, at in encode_column(pa.array(texts, pa.string()), merging_encoder(PATH)):
        out += [ids[a:b].tolist() for a, b in zip(at, at[1:])]
    return out


def theirs(texts):
    return [x.ids for x in LIBRARY.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_those_of_the_library():
    assert ours(ODD) == theirs(ODD)
    assert ours([None, "x"]) == theirs(["", "x"])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" '\n\tsretvmld19.é "), st.characters(codec="utf-8", max_codepoint=0x2FFF, categories=["L", "N", "P", "Z", "S"])), max_size=30), max_size=5))
def test_any_texts_are_cut_and_merged_as_the_library_does(texts):
    assert ours(texts) == theirs(texts)


def test_decoding_gives_the_text_back():
    decoder = Decoder(merge_list(PATH).strings)
    for text, ids in zip(ODD, ours(ODD)):
        assert decoder.decode(np.array(ids, np.int64))[0].tobytes().decode() == text


def test_documents_round_trip(spark):
    rows = [(k, t) for k, t in enumerate(ODD)] + [(None, "no id"), (7, ODD[7]), (99, None)]
    documents = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, ids string")
    encoded = encode_documents(documents, PATH)
    assert sorted(map(str, decode_documents(encoded, PATH).collect())) == sorted(map(str, documents.selectExpr("doc_id", "coalesce(text, '') text").collect()))
    assert round_trip_digests(documents, PATH).count() == len(rows)
    assert round_trip_digests(documents.limit(0), PATH).count() == 0
