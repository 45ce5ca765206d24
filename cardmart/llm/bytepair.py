"""Byte-level byte-pair encoding and decoding of whole text columns.

Texts are cut into pieces (a word with the space before it, a number, a run of signs, white
space) by array steps, each distinct piece is encoded once, and the ids are laid out by lookup.
The encoder keeps the ids of pieces that it has met, up to a fixed number, across the batches
and tasks of a Python worker.

A piece is encoded by merging neighbouring symbols in the order of the merge list: a queue holds
the ranks of the pairs that can merge, the symbols form a doubly linked list, and queue entries
whose symbols have changed since are skipped.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmart.llm.textbytes import SubstringHash, column_bytes, slices

KEPT_PIECES = 1_500_000
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
#: Unicode's White_Space characters
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def _classes() -> np.ndarray:
    """Space, letter, number or other sign, for each code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(0x110000)], np.uint8)
    table[_WHITE] = _SPACE
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    classes = _classes()
    out = classes[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
        first, second, third, fourth = (padded[lead + k] for k in range(4))
        point = np.where(first < 0xE0, (first & 31) << 6 | second & 63, np.where(first < 0xF0, (first & 15) << 12 | (second & 63) << 6 | third & 63, (first & 7) << 18 | (second & 63) << 12 | (third & 63) << 6 | fourth & 63))
        kind = classes[np.minimum(point, 0x10FFFF)]
        out[lead] = kind
        for k, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            long = first >= least
            out[lead[long] + k] = kind[long]
    return out


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece of these texts starts: the splits of the byte-level pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``."""
    if not len(data):
        return np.zeros(0, np.int64)
    kind = _byte_classes(data)
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    new = text_start[:-1].copy()
    new[1:] |= kind[1:] != kind[:-1]
    run = np.flatnonzero(new)
    run_kind, run_end = kind[run], np.append(run[1:], len(data))
    starts = new.copy()

    # of white space before other characters, the last character stands alone or, a plain space, joins them
    before = np.flatnonzero((run_kind == _SPACE) & ~text_start[run_end])
    last = run_end[before] - 1
    for _ in range(3):
        last -= (data[last] & 0xC0) == 0x80
    starts[last] = True
    joins = data[last] == 32
    starts[run_end[before][joins]] = False

    # an apostrophe that no space joins takes one of a few endings with it
    quote = run[(run_kind == _SIGN) & (data[run] == 39) & (run_end - run == 1)]
    quote = quote[starts[quote] & (quote + 1 < len(data))]
    quote = quote[~text_start[quote + 1]]
    if len(quote):
        padded = np.append(data, np.zeros(2, np.uint8))
        inside = np.append(text_start, True)
        taken = np.zeros(len(quote), np.int64)
        for ending in _CONTRACTIONS:
            fits = np.logical_and.reduce([padded[quote + 1 + k] == ord(c) for k, c in enumerate(ending)])
            if len(ending) == 2:
                fits &= ~inside[quote + 2]
            taken[fits & (taken == 0)] = len(ending)
        quote, taken = quote[taken > 0], taken[taken > 0]
        starts[quote + 1] = False
        after = quote + 1 + taken
        starts[after[after < len(data)]] = True
        # white space after the ending keeps its own cuts, and other characters start anew there
    return np.flatnonzero(starts)


class MergeList:
    """The vocabulary and merge ranks of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            said = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        vocabulary = {bytes(byte_of[c] for c in token): number for token, number in said["model"]["vocab"].items() if all(c in byte_of for c in token)}
        self.special = {x["content"].encode(): x["id"] for x in said["added_tokens"]}
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        spelled = {number: token for token, number in vocabulary.items()} | {number: token for token, number in self.special.items()}
        self.strings = [spelled.get(k, b"") for k in range(max(spelled) + 1)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(said["model"]["merges"]):
            left, right = (bytes(byte_of[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges.setdefault((vocabulary[left], vocabulary[right]), (rank, vocabulary[left + right]))

    def encode_piece(self, piece: bytes) -> list[int]:
        symbols = [self.byte_ids[b] for b in piece]
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*merge, k, left, right) for k, (left, right) in enumerate(zip(symbols, symbols[1:])) if (merge := merges.get((left, right)))]
        queue = [(rank, k, merged, left, right) for rank, merged, k, left, right in queue]
        heapq.heapify(queue)
        while queue:
            _, k, merged, left, right = heapq.heappop(queue)
            other = after[k]
            if symbols[k] != left or other >= n or symbols[other] != right:
                continue
            symbols[k], symbols[other] = merged, -1
            following = after[k] = after[other]
            if following < n:
                before[following] = k
                if merge := merges.get((merged, symbols[following])):
                    heapq.heappush(queue, (merge[0], k, merge[1], merged, symbols[following]))
            if (previous := before[k]) >= 0 and (merge := merges.get((symbols[previous], merged))):
                heapq.heappush(queue, (merge[0], previous, merge[1], symbols[previous], merged))
        return [s for s in symbols if s >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        return [self.encode_piece(p) for p in pieces]


class ColumnEncoder:
    """Encodes text columns; ``encode_pieces`` turns distinct pieces into lists of ids."""

    def __init__(self, special: dict[bytes, int], encode_pieces: Callable[[list[bytes]], list[list[int]]]) -> None:
        self.special, self.encode_pieces = special, encode_pieces
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.keys) + len(keys) > KEPT_PIECES:
            self._forget()
        coded = self.encode_pieces(pieces)
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((i for c in coded for i in c), np.uint32, int(counts.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(len(self.ids), np.uint32))
        self.ids[self.used : self.used + len(flat)] = flat
        at = self.used + np.cumsum(counts) - counts
        self.used += len(flat)
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.counts = np.insert(self.keys, place, keys), np.insert(self.at, place, at), np.insert(self.counts, place, counts)

    def _specials(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, id) of each special token's string, from left to right."""
        raw, found = data.tobytes(), []
        for token, number in self.special.items():
            at = raw.find(token)
            while at >= 0:
                found.append((at, at + len(token), number))
                at = raw.find(token, at + len(token))
        return sorted(found)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offset of each text's first id)."""
        special = [(a, b, i) for a, b, i in self._specials(data) if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        cuts = np.union1d(offsets, np.array([x for a, b, _ in special for x in (a, b)], np.int64)) if special else offsets
        start = cut_pieces(data, cuts)
        if special:
            inner = np.zeros(len(data) + 1, bool)
            for a, b, _ in special:
                inner[a + 1 : b] = True
            start = start[~inner[start]]
        end = np.append(start[1:], len(data))
        keys = SubstringHash(data).of(start, end)
        distinct, first, member = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
            unknown = self.keys[place] != distinct
        else:
            unknown = np.ones(len(distinct), bool)
        if unknown.any():
            if len(self.keys) + int(unknown.sum()) > KEPT_PIECES:
                unknown[:] = True
            raw, one = data.tobytes(), first[unknown]
            self._learn(distinct[unknown], [raw[a:b] for a, b in zip(start[one].tolist(), end[one].tolist())])
        place = np.searchsorted(self.keys, distinct)[member] if len(distinct) else np.zeros(0, np.int64)
        counts, at = self.counts[place], self.at[place]
        if special:
            which = np.searchsorted(start, [a for a, _, _ in special])
            counts[which] = 1
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(at - (ends - counts), counts)]
        if special:
            ids[(ends - counts)[which]] = [i for _, _, i in special]
        return ids, np.append(0, ends)[np.searchsorted(start, offsets)]


@functools.lru_cache(maxsize=2)
def merge_list(path: str) -> MergeList:
    return MergeList(path)


@functools.lru_cache(maxsize=2)
def merging_encoder(path: str) -> ColumnEncoder:
    merges = merge_list(path)
    return ColumnEncoder(merges.special, merges.encode_pieces)


class Decoder:
    """Turns ids into bytes by laying the vocabulary's strings end to end."""

    def __init__(self, strings: list[bytes]) -> None:
        self.flat = np.frombuffer(b"".join(strings), np.uint8)
        self.counts = np.fromiter(map(len, strings), np.int64, len(strings))
        self.at = np.cumsum(self.counts) - self.counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offset of each id's first byte)."""
        counts = self.counts[ids]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.arange(total) + np.repeat(self.at[ids] - (ends - counts), counts)], np.append(0, ends)


def readable(raw: bytes) -> bytes:
    """The UTF-8 of these bytes read as text; what isn't UTF-8 reads as the replacement character."""
    try:
        raw.decode()
        return raw
    except UnicodeDecodeError:
        return raw.decode("utf-8", "replace").encode()


def encode_column(column: pa.Array, encoder: ColumnEncoder) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs [first, last) of the column's texts: their ids, and each text's offset in them."""
    data, offsets = column_bytes(column)
    for first, last in slices(offsets):
        ids, at = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        yield first, last, ids, at


def tokenizer_file(folder: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file of this name in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids: (doc_id, ids array<int>). A null text has none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merging_encoder(tokenizer)
        for batch in batches:
            for first, last, ids, at in encode_column(batch.column(1), encoder):
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists], ["doc_id", "ids"])

    return documents.select(key, text).mapInArrow(work, f"doc_id {documents.schema[key].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's text from its ids: (doc_id, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(merge_list(tokenizer).strings)
        for batch in batches:
            texts = [None if ids is None else readable(decoder.decode(np.array(ids, np.int64))[0].tobytes()).decode() for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, decode its ids, and give both as SHA-256 digests, to compare two encoders
    over a whole corpus without storing its ids: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    A null text reads as empty. Ids count as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8. Repeated rows give repeated rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = merging_encoder(tokenizer), Decoder(merge_list(tokenizer).strings)
        for batch in batches:
            for first, last, ids, at in encode_column(batch.column(1), encoder):
                decoded, byte_at = decoder.decode(ids)
                raw, text = ids.astype("<u4").tobytes(), decoded.tobytes()
                spans = list(zip(at[:-1].tolist(), at[1:].tolist()))
                text_at = byte_at[at].tolist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(at), pa.int64()),
                    pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in spans], pa.string()),
                    pa.array([hashlib.sha256(readable(text[a:b])).hexdigest() for a, b in zip(text_at, text_at[1:])], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(work, schema)
