"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

Every record is a leaf; the leaves of a group form a tree, and the trees' roots form one more. FANOUT
neighbouring nodes become the SHA-256 of their hexadecimal digests. Whoever knows the root can check a
single record with the digests of its siblings, without the rest of the data.

Nodes are numbered in order and cut into aligned blocks of BLOCK. A block keeps each of its levels as one
string of digests, so parents are hashes of fixed-width substrings, and a node's siblings are what
stands left and right of it. The blocks' own roots are the nodes of the next round, which is BLOCK
times smaller. No task ever sees more than a block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.session import ensure_checkpoint_dir

FANOUT, BLOCK = 16, 256
_DIGEST = 64
_RUN = FANOUT * _DIGEST
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column) -> Column:
    """SHA-256 over all fields, each as its UTF-8 length, a colon and its value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, counted from 0 in each ``tree`` by ``order``, and ``size``, the tree's nodes.

    Rows are sorted by range, so a large tree spreads over many tasks; only counts meet in a window.
    """
    slot = F.monotonically_increasing_id()
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("slot", slot)
    dealt = dealt.withColumn("part", F.shiftright("slot", 33)).checkpoint()
    runs = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("held"), F.min("slot").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return dealt.join(runs, ["tree", "part"]).withColumn("place", F.col("slot") + F.col("shift")).drop("slot", "part", "shift")


def _parents(level: Column) -> Column:
    """The next level's string: the hash of each run of FANOUT digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / _RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * _RUN + 1, F.lit(_RUN)), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """What stands left and right of a node in its run."""
    at, start = place % FANOUT, F.floor(place / FANOUT).cast("int") * _RUN
    return F.struct(F.substring(level, start + 1, at * _DIGEST).alias("left"),
                    F.substring(level, start + (at + 1) * _DIGEST + 1, (FANOUT - 1 - at) * _DIGEST).alias("right"))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, from nodes (tree, size, place, node, record) up to one block a tree.

    A tree that is done early passes its root on unchanged.
    """
    rounds, most = [], None
    while most is None or most > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "node", "record")))
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
        blocks = blocks.withColumn("level", F.array_join("members.node", ""))
        blocks = blocks.withColumn("upper", F.when(F.col("size") > FANOUT, _parents(F.col("level"))))
        top = F.when(F.col("size") > 1, F.sha2(F.coalesce("upper", "level"), 256)).otherwise(F.col("level"))
        rounds.append(blocks.withColumn("top", top).checkpoint())
        most = rounds[-1].agg(F.max(F.ceil(F.col("size") / BLOCK))).first()[0] or 1
        nodes = rounds[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.col("top").alias("node"), F.lit(None).alias("record"))
    return rounds


def _path(place: Column, above: Column) -> Column:
    """The siblings of a block's node on every level up to the dataset's root."""
    at = (place % BLOCK).cast("int")
    own = F.array(_siblings(F.col("level"), at))
    both = F.array(_siblings(F.col("level"), at), _siblings(F.col("upper"), F.floor(at / FANOUT).cast("int")))
    return F.when(F.col("size") > FANOUT, F.concat(both, above)).when(F.col("size") > 1, F.concat(own, above)).otherwise(above)


def _within(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``blocks`` with what ``above`` says about the node that each became."""
    return blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"])


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, path, ...) of the nodes that the first of ``rounds`` became, from those of the trees' roots."""
    others = [c for c in above.columns if c not in ("tree", "place", "path")]
    for blocks in reversed(rounds):
        nodes = F.transform("members", lambda m: F.struct(m.place.alias("place"), _path(m.place, F.col("path")).alias("path"), m.record.alias("record")))
        above = _within(blocks, above).select("tree", F.explode(nodes).alias("n"), *others).select("tree", "n.*", *others)
        if blocks is not rounds[0]:
            above = above.drop("record")
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))


def verified_manifest(documents: DataFrame, received: str = "text") -> DataFrame:
    """Every document's place in the manifest, and whether the text received for it is the recorded one.

    ``documents`` has FIELDS; the column ``received`` holds the texts to check. Trees are by source, null
    first, then in UTF-8 order; their leaves are ordered by doc_id, null first. Returns, for each row:
    doc_id, leaf, subroot (of its source), root, proof_sha256 (the hash of all siblings on the way up),
    folded_root (from the received text and those siblings) and verified (whether that is the root).
    Rows that repeat a doc_id are leaves of their own, ordered by digest. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    leaf = record_digest(*[F.col(c) for c in FIELDS])
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), record_digest(*[F.col(received if c == "text" else c) for c in FIELDS]))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = documents.select(tree.alias("tree"), "doc_id", leaf.alias("node"), changed.alias("changed")).checkpoint()
    leaves = _numbered(leaves, ["doc_id", "node"]).select("tree", "size", "place", "node", F.struct("doc_id", "changed").alias("record"))
    rounds = _rounds(leaves)

    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("top").alias("node"), F.col("tree").alias("name"))
    subroots = _numbered(subroots, ["name"]).select("tree", "size", "place", "node", F.struct("name", "node").alias("record"))
    upper = _rounds(subroots)
    none = F.array().cast("array<struct<left:string,right:string>>")
    top = upper[-1].select("tree", F.lit(0).cast("long").alias("place"), none.alias("path"), F.col("top").alias("root"))
    above = _paths(upper, top).select(F.col("record.name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("record.node").alias("subroot"), "root")

    first = rounds[0]
    if len(rounds) > 1:
        above = _paths(rounds[1:], above).drop("record")

    def proof(m: Column) -> Column:
        path = _path(m.place, F.col("path"))
        siblings = F.array_join(F.transform(path, lambda s: F.concat(s.left, s.right)), "")
        return F.struct(m.record.doc_id.alias("doc_id"), m.node.alias("leaf"), F.sha2(siblings, 256).alias("proof_sha256"),
                        folded(F.coalesce(m.record.changed, m.node), path).alias("folded_root"))

    proofs = _within(first, above).select(F.explode(F.transform("members", proof)).alias("p"), "subroot", "root")
    return proofs.select("p.doc_id", "p.leaf", "subroot", "root", "p.proof_sha256", "p.folded_root", (F.col("p.folded_root") == F.col("root")).alias("verified"))
