"""Token counts of whole texts, huge ones in overlapping chunks.

Encoding takes many times the memory of the text, so a long text is encoded chunk by chunk. Neighbouring
chunks overlap. A byte-level tokenizer first cuts the text into pieces, from left to right and looking
no further back than the piece's own start. So where both chunks start a piece at the same place of
their overlap, they agree from there on, and the counts are spliced there. The place must lie a little
before the first chunk's end, so that nothing beyond that end could have moved it: neither a longer
ending nor a special token's string that the end cuts in two. If the overlap has no such place, it is
widened, and if it fills the chunk, the chunk itself is made longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmart.llm.bytepair import ColumnEncoder, cut_pieces, merge_list
from cardmart.llm.packing import library_encoder
from cardmart.llm.textbytes import column_bytes, slices

#: in bytes
CHUNK, OVERLAP = 1 << 16, 1 << 8
#: bytes after a piece that can still change where it ends
LOOK_AHEAD = 4


class Encoded:
    """A chunk's tokens and pieces by the places in the text where they start."""

    def __init__(self, encoder: ColumnEncoder, lengths: np.ndarray, text: np.ndarray, start: int, end: int) -> None:
        data = text[start:end]
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        ends = np.cumsum(lengths[ids])
        tokens = ends - lengths[ids]
        special = np.isin(ids, list(encoder.special.values()))
        cuts = np.unique(np.concatenate([[0, len(data)], tokens[special], ends[special]]))
        self.end, self.tokens = end, tokens + start
        self.pieces = np.intersect1d(cut_pieces(data, cuts), tokens, assume_unique=True) + start

    def before(self, place: int) -> int:
        """How many tokens start before ``place``."""
        return int(np.searchsorted(self.tokens, place))


class ChunkedCounter:
    """Counts the tokens of UTF-8 texts; ``chunk`` and ``overlap`` change the memory needed, not the counts."""

    def __init__(self, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        self.encoder = library_encoder(tokenizer)
        self.lengths = np.array([len(s) for s in merge_list(tokenizer).strings])
        self.margin = max([LOOK_AHEAD, *map(len, self.encoder.special)])
        self.chunk, self.overlap = max(chunk, 8), max(overlap, self.margin + 8)

    def _encode(self, text: np.ndarray, start: int, end: int) -> Encoded:
        return Encoded(self.encoder, self.lengths, text, start, end)

    def _next(self, text: np.ndarray, own: Encoded, after: int) -> tuple[int, Encoded] | None:
        """The first place after ``after`` that the next chunk proves to start a piece, and that chunk;
        None if no overlap that ``own`` has room for holds such a place."""
        overlap = self.overlap
        while own.end - overlap > after:
            begin = _character(text, own.end - overlap)
            other = self._encode(text, begin, _character(text, own.end + max(self.chunk, overlap)))
            common = np.intersect1d(own.pieces, other.pieces, assume_unique=True)
            # the other chunk's own start was chosen blindly, so it proves nothing
            common = common[(common > max(begin, after)) & (common <= own.end - self.margin)]
            if len(common):
                return int(common[0]), other
            overlap *= 4
        return None

    def count(self, text: np.ndarray) -> int:
        """The number of tokens of one text of any length."""
        place, total = 0, 0
        own = self._encode(text, 0, _character(text, self.chunk))
        while own.end < len(text):
            found = self._next(text, own, place)
            if found:
                total += own.before(found[0]) - own.before(place)
                place, own = found
            else:
                # from a proven place on, a longer chunk is right as far as it goes
                own = self._encode(text, place, _character(text, place + 2 * (own.end - place)))
        return total + len(own.tokens) - own.before(place)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text in ``data``."""
        if len(offsets) == 2 and offsets[1] > self.chunk:
            return np.array([self.count(data)])
        return np.diff(self.encoder.encode(data, offsets)[1])


def _character(text: np.ndarray, place: int) -> int:
    """The start of the character that ``place`` is in, or the text's end."""
    if place >= len(text):
        return len(text)
    while place and text[place] & 0xC0 == 0x80:
        place -= 1
    return place


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row: the text's UTF-8 bytes, its tokens, and whether
    those are more than ``limit``.

    Counts are those of the byte-level tokenizer file ``tokenizer`` without added tokens; a special
    token's string inside a text counts as that token. A null text is empty. Repeated rows and null ids
    stay as they are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(tokenizer, chunk, overlap)
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for first, last in slices(offsets, counter.chunk):
                counts = counter.counts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(offsets[first : last + 1]), pa.int64()),
                    pa.array(counts, pa.int64()), pa.array(counts > limit),
                ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select("doc_id", "text").mapInArrow(work, schema)
