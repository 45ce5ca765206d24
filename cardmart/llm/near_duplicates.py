"""Near-duplicate documents by order min-hash and banded alignment.

A sketch takes the few runs of words with the least hashes, each run marked by how often it has
come before in the text, and keeps them in the order of the text: two texts share a sketch about as
often as they share runs of words in the same order. Texts that share one of SKETCHES are compared
with the first document of that sketch by aligning their words, and linked if few of them differ.

Exact copies are gathered before, so a group of thousands counts once. Then documents meet the one of each
of their sketches that has most in common with others, and those still apart meet LEADERS of about each
length, which joins most copies. Last, all that share a sketch meet, unless links already join them:
sketches of at most FEW texts, or mostly of one group, at once, while others are split by words, so that only
texts meet that have rare words in common, as near ones must. Texts only make a pair if their words, in any
order, let them be near: different texts with a passage in common make none. The number of steps is always
the same, however many documents there are and however many share a sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.textbytes import SubstringHash, Words, column_bytes, groups, mix, shingles, slices
from cardmart.operators.identity import connected_components
from cardmart.session import ensure_checkpoint_dir

RUN_WORDS = 5
SKETCHES = 16
IN_SKETCH = 2
SIMILARITY = 0.8
BAND = 8
LEADERS = 4
FEW = 8
_PARITY_BITS = 2048
_ALIGNED = 128
_RUN_FACTOR = 0x3C6EF372
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _marked(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of shingles together with how many equal ones come before in their text."""
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    order, starts, member = groups(hashes ^ mix(text + np.uint64(1)))
    earlier = np.empty(len(order), np.int64)
    earlier[order] = np.arange(len(order)) - starts[member[order]] if len(order) else 0
    return mix(hashes + earlier.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def order_sketches(hashes: np.ndarray) -> np.ndarray:
    """A text's sketches from the marked hashes of its shingles, in their order."""
    drawn = hashes * _SEEDS[:, None]
    drawn ^= drawn >> np.uint64(32)
    least = np.argpartition(drawn, IN_SKETCH - 1, axis=1)[:, :IN_SKETCH] if len(hashes) > IN_SKETCH else np.tile(np.arange(len(hashes)), (SKETCHES, 1))
    runs = hashes[np.sort(least, axis=1)]
    total = _SEEDS.copy()
    for k in range(runs.shape[1]):
        total = mix(total + runs[:, k]) * np.uint64(0x9E3779B97F4A7C15)
    return total


def sketch_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, same long, length int, sketches array<long>): ``same`` is equal for texts with the same words, ``length`` their number."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in slices(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                hashes = words.hashes()
                whole = SubstringHash(hashes).of(words.first[:-1], words.first[1:]) + np.diff(words.first).astype(np.uint64)
                marked, at = shingles(hashes, words.first, RUN_WORDS)
                marked = _marked(marked, at)
                sketches = [order_sketches(marked[x:y]).view(np.int64) if y > x else np.zeros(0, np.int64) for x, y in zip(at.tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(whole.view(np.int64)), pa.array(np.diff(words.first), pa.int32()), pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "same", "length", "sketches"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, same long, length int, sketches array<long>")


def _trimmed(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both without what they have in common at their start and end."""
    for _ in range(2):
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[:n] != b[:n])
        same = int(differs[0]) if len(differs) else n
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def banded_distances(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distance of each pair of word sequences, where it is at most ``band``; else a greater number.

    Only cells within ``band`` of the diagonal are filled, row by row for all pairs at once.
    """
    rows, columns = (np.array([len(p[k]) for p in pairs]) for k in (0, 1))
    out = np.full(len(pairs), band + 1)
    order = np.argsort(-rows)
    order = order[np.abs(rows - columns)[order] <= band]
    if not len(order):
        return out
    height, width = int(rows.max()), 2 * band + 1
    first, second = np.zeros((len(order), height), np.int64), np.full((len(order), height + width + 1), -1, np.int64)
    for k, p in enumerate(order):
        first[k, : rows[p]] = pairs[p][0]
        second[k, band : band + columns[p]] = pairs[p][1][: height + band + 2]
    step = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 20)
    cells = np.tile(np.where(step >= band, step - band, far).astype(np.int32), (len(order), 1))
    active = len(order)
    for row in range(height + 1):
        while active and rows[order[active - 1]] == row:
            active -= 1
            out[order[active]] = cells[active, columns[order[active]] - row + band]
        if not active:
            break
        cells = cells[:active]
        new = cells + (second[:active, row : row + width] != first[:active, row, None])
        new[:, :-1] = np.minimum(new[:, :-1], cells[:, 1:] + 1)
        cells = np.minimum.accumulate(new - step, axis=1) + step
    return out


def _common_runs(a: np.ndarray, b: np.ndarray, size: int) -> int:
    """How many runs of ``size`` words both have, repeats counted."""
    sums = [sum(x[k : max(0, len(x) - size + 1) + k] * (2 * _RUN_FACTOR * k + 1) for k in range(size)) for x in (a, b)]
    (own, times), (other, others) = (np.unique(x, return_counts=True) for x in sums)
    _, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    return int(np.minimum(times[i], others[j]).sum())


def _may_be_within(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """False only if more than ``edits`` words differ: an edit takes away at most ``size`` of the runs of that size."""
    longer = max(len(a), len(b))
    return all(_common_runs(a, b, size) >= longer - size + 1 - size * edits for size in (1, 2, 3) if longer >= size)


def are_near(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether at most 1 - ``similarity`` of the longer sequence's words must be edited to get the other."""
    allowed = np.array([int((1 - similarity) * max(len(a), len(b)) + 1e-9) for a, b in pairs])
    near = np.zeros(len(pairs), bool)
    core = {k: _trimmed(a, b) for k, (a, b) in enumerate(pairs) if abs(len(a) - len(b)) <= allowed[k]}
    candidates = [k for k, (a, b) in core.items() if _may_be_within(a, b, int(allowed[k]))]
    band = BAND
    while candidates:
        for at in range(0, len(candidates), _ALIGNED):
            some = candidates[at : at + _ALIGNED]
            near[some] = banded_distances([core[k] for k in some], band) <= np.minimum(band, allowed[some])
        candidates = [k for k in candidates if not near[k] and allowed[k] > band]
        band *= 4
    return near


def _linked(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (doc_id, leader) whose words, (doc_id, words binary), are near."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ALIGNED):
                part = batch.slice(at, _ALIGNED)
                both = [[np.frombuffer(x, np.uint16).astype(np.int64) for x in part.column(k).to_pylist()] for k in (2, 3)]
                near = pa.array(are_near(list(zip(*both))))
                yield pa.RecordBatch.from_arrays([part.column(0).filter(near), part.column(1).filter(near)], ["doc_id", "leader"])

    own, led = words.select("doc_id", F.col("words").alias("own")), words.select(F.col("doc_id").alias("leader"), F.col("words").alias("led"))
    # the last join deals the pairs out by document, so that those of one leader are aligned by many tasks;
    # their number is given, as adaptive execution would merge them by their bytes, which are few for the work
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.join(led, "leader").repartition(tasks, "doc_id").join(own, "doc_id").select("doc_id", "leader", "own", "led").mapInArrow(align, "doc_id long, leader long")


def parities(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, which of _PARITY_BITS sets hold an odd number of its words, as 64-bit values.

    A word's second occurrence counts as another word. So replacing a word changes two bits at most, and adding
    or removing one changes one."""
    marked = _marked(words.astype(np.uint64), first) % np.uint64(_PARITY_BITS)
    odd = [np.bincount(marked[x:y].astype(np.int64), minlength=_PARITY_BITS) & 1 for x, y in zip(first, first[1:])]
    return np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)


def _words_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, words binary, parity array<long>) of the wanted ids: a 16-bit hash for each word.

    Of 65,536 different words one passes for equal, so an alignment may miss an edit now and then.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in slices(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                short = (words.hashes() >> np.uint64(48)).astype(np.uint16)
                texts = [short[x:y].tobytes() for x, y in zip(words.first, words.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(texts, pa.binary()), pa.array(list(parities(short, words.first)), pa.list_(pa.int64()))], ["doc_id", "words", "parity"])

    return documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(work, "doc_id long, words binary, parity array<long>")


def _apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Members (sketch, doc_id) of sketches that hold more than one group of ``joined``, (doc_id, length, parity, shared, sketches, group).

    Added are the columns of ``joined``, how many members the sketch has (size), its largest group (most) and
    how many are in that (kin)."""
    placed = members.select("sketch", "doc_id").join(joined, "doc_id")
    return placed.join(_mixed(placed), "sketch")


def _mixed(placed: DataFrame) -> DataFrame:
    """(sketch, size, most, kin) of the sketches with more than one group."""
    kin = placed.groupBy("sketch", "group").agg(F.count(F.lit(1)).alias("kin"))
    sizes = kin.groupBy("sketch").agg(F.sum("kin").alias("size"), F.max(F.struct("kin", "group")).alias("top"), F.count(F.lit(1)).alias("groups"))
    return sizes.where("groups > 1").select("sketch", "size", F.col("top.group").alias("most"), "top.kin")


def _may_be_near(length: Column, parity: Column, other_length: Column, other_parity: Column) -> Column:
    """False only if more words differ than near texts may have."""
    edits = F.floor(F.greatest(length, other_length) * (1 - SIMILARITY) + 1e-9)
    apart = F.abs(length - other_length)
    changed = reduce(Column.__add__, [F.bit_count(parity[k].bitwiseXOR(other_parity[k])) for k in range(_PARITY_BITS // 64)])
    return (apart <= edits) & (changed <= 2 * edits - apart)


def _pairs(members: DataFrame, leaders: DataFrame, once: bool = False) -> DataFrame:
    """(doc_id, leader) of different groups that share a sketch and that their words let be near.

    With ``once`` they only meet in the least sketch (column ``within``) of those that both have."""
    led = leaders.select("sketch", F.col("doc_id").alias("leader"), F.col("group").alias("other"), F.col("length").alias("led"), F.col("parity").alias("odd"), F.col("sketches").alias("others"))
    near = _may_be_near(F.col("length"), F.col("parity"), F.col("led"), F.col("odd"))
    if once:
        near &= F.array_min(F.array_intersect("sketches", "others")) == F.col("within")
    pairs = members.join(led, "sketch").where((F.col("group") != F.col("other")) & near)
    return pairs.select(F.greatest("doc_id", "leader").alias("doc_id"), F.least("doc_id", "leader").alias("leader")).distinct()


def _leaders(members: DataFrame, count: int, by: list[str | Column], order: list[str | Column]) -> DataFrame:
    """The first ``count`` members in this order for each value of ``by``."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return members.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _join_groups(joined: DataFrame, found: DataFrame) -> DataFrame:
    """``joined`` (doc_id, length, parity, shared, sketches, group) after the links ``found`` (doc_id, leader).

    Each group takes the least name that it can reach over two links. That settles most; where a chain is
    longer, texts of one class may meet once more. The classes themselves come from all links at the end.
    """
    ends = found.join(joined, "doc_id").select("leader", F.col("group").alias("one")).join(joined.select(F.col("doc_id").alias("leader"), F.col("group").alias("other")), "leader")
    links = ends.select("one", "other")
    least = links.union(links.select("other", "one")).groupBy("one").agg(F.min("other").alias("other")).select("one", F.least("one", "other").alias("other")).checkpoint()
    further = least.select(F.col("one").alias("other"), F.col("other").alias("name"))
    least = least.join(further, "other").select(F.col("one").alias("group"), "name")
    return joined.join(least, "group", "left").withColumn("group", F.coalesce("name", "group")).select(joined.columns).checkpoint()


def _word_counts(words: DataFrame) -> np.ndarray:
    """How often each of the 65,536 short hashes occurs in these texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_py(), np.uint16), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(1 << 16, np.int64)
    found = words.select("words").mapInArrow(work, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts[found["word"].to_numpy()] = found["n"]
    return counts


def _split(members: DataFrame, documents: DataFrame, words: DataFrame) -> DataFrame:
    """``members`` (sketch, doc_id and more) in smaller sketches, in which all near texts of a sketch still meet.

    Of n words at most a fifth differ between near texts. So if each text lists one more than a fifth of its
    words, the rarest first, near ones have a listed word in common.
    """
    wanted = members.select("doc_id").distinct().checkpoint()
    counts = _word_counts(words.join(wanted, "doc_id", "left_semi"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in slices(offsets):
                own = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                hashes = own.hashes()
                marked, often = _marked(hashes, own.first), counts[hashes >> np.uint64(48)]
                rarest = []
                for x, y in zip(own.first.tolist(), own.first[1:].tolist()):
                    listed = int((1 - SIMILARITY) * (y - x) + 1e-9) + 1
                    rarest.append(marked[x:y][np.lexsort((marked[x:y], often[x:y]))[:listed]].view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(rarest, pa.list_(pa.int64()))], ["doc_id", "rarest"])

    listed = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(work, "doc_id long, rarest array<long>")
    spread = members.join(listed, "doc_id").withColumn("word", F.explode("rarest"))
    return spread.withColumn("sketch", F.xxhash64("sketch", "word")).select(members.columns)


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document (doc_id long, text): the least id of those it is near, step by step.

    Texts are near if at most a fifth of the longer one's words must be edited to get the other's; words
    are split at white space, with A-Z in lower case. Texts must share a sketch to be compared: nearly all
    with up to a tenth of their words edited do, but only a part of those with more. Texts without words,
    null ones too, are equal to each other. Texts of fewer than five words only match if equal. Rows
    without an id are left out; rows that repeat an id are one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.where("doc_id is not null")
    sketches = sketch_documents(documents).checkpoint()
    firsts = sketches.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = sketches.select("doc_id", "same").join(firsts, "same").select("doc_id", "first")
    distinct = sketches.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = distinct.select("doc_id", F.explode(F.array_distinct("sketches")).alias("sketch"))
    keys = members.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(keys, "sketch").checkpoint()
    shared = members.groupBy("doc_id").agg(F.sum("size").alias("shared"), F.collect_set("sketch").alias("sketches"))
    words = _words_of(documents, shared.select("doc_id")).checkpoint()
    lengths = words.select("doc_id", (F.octet_length("words") / 2).cast("int").alias("length"), "parity").distinct()
    joined = lengths.join(shared, "doc_id").withColumn("group", F.col("doc_id")).checkpoint()
    left = members.select("sketch", "doc_id").join(joined, "doc_id")
    links = [_linked(_pairs(left, _leaders(left, 1, ["sketch"], [F.desc("shared"), "doc_id"])), words).checkpoint()]
    joined = _join_groups(joined, links[-1])
    left = _apart(members, joined).checkpoint()
    # copies too far from the best one are seldom far from all others of about their length
    leaders = _leaders(left, LEADERS, ["sketch", F.floor(F.log(F.col("length") + 1.0) * 20)], [F.xxhash64("doc_id"), "doc_id"])
    links.append(_linked(_pairs(left, leaders), words).checkpoint())
    joined = _join_groups(joined, links[-1])
    left = _apart(members, joined).checkpoint()
    at_once = (F.col("size") <= FEW) | (2 * F.col("kin") >= F.col("size"))
    few, many = (left.where(c).select("sketch", "doc_id", "group", F.col("sketch").alias("within")) for c in (at_once, ~at_once))
    # most rows of a split meet no other group: what texts are compared by is added to the rest alone
    parts = few.union(_split(many, documents, words)).repartition("sketch").checkpoint()
    parts = parts.join(_mixed(parts), "sketch").join(joined.select("doc_id", "length", "parity", "sketches"), "doc_id")
    links.append(_linked(_pairs(parts, parts.where("group <> most"), once=True), words).checkpoint())
    links = reduce(DataFrame.union, links)
    ends = links.select(F.col("doc_id").alias("NODE"), F.col("leader").alias("KEY")).union(links.select("leader", "leader")).distinct().checkpoint()
    classes = connected_components(ends.select("NODE").distinct(), ends)
    named = copies.join(classes.withColumnRenamed("NODE", "first"), "first", "left")
    return named.select("doc_id", F.coalesce("LABEL", "first").alias("class_id")).distinct()


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` without those that are near one with a smaller id; rows without an id stay."""
    later = near_duplicate_classes(documents).where("doc_id <> class_id").select("doc_id")
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)
