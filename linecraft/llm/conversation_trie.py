"""The trie of shared conversation beginnings, built and summed by halving its height.

Van Emde Boas recursion: sequences are cut at half their greatest depth. The cut prefixes
become the names of forests; equal upper parts and equal lower parts of one forest are
merged, and both kinds are cut again, all pieces of a height in one step. When every piece
is a single turn, the pieces are the trie's nodes. Totals then go upward: at each height,
what hangs below a cut is added to the turns between the cut and the top of its piece.
A trie of depth d takes log2(d) steps each way, and no step holds a whole subtree.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from linecraft.llm.tables import stored

#: Conversations whose ids may stand in one row while the members of a node are listed.
ID_RANGE = 1024

#: The name of the beginning without turns.
ROOT = b""

SEQUENCE = "conv_id long, turns array<struct<key binary, size int>>"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as a digest of role and text and the text's length.

    Takes rows of ``conv_id, turn, role, text``; returns ``conv_id, turns``. Rows without a
    turn number come first; rows of equal number are ordered by digest. A null role or text
    counts as empty. Rows without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text)))).alias("key"),
        F.length(text).alias("size"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "key", "size")))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.key.alias("key"), t.size.alias("size"))).alias("turns"))


def _named(sequences: DataFrame) -> DataFrame:
    """Replace each turn's digest by one of all turns up to it: the name of that beginning."""

    def rows(batches):
        for batch in batches:
            turns = batch.column("turns")
            flat, edge = turns.flatten(), [0, *(n or 0 for n in turns.value_lengths().to_pylist())]
            keys, names, at = flat.field("key").to_pylist(), [], 0
            for n in edge[1:]:
                name = ROOT
                for key in keys[at : at + n]:
                    name = hashlib.md5(name + key).digest()
                    names.append(name)
                at += n
            named = pa.StructArray.from_arrays([pa.array(names, pa.binary()), flat.field("size")], ["name", "size"])
            offsets = pa.array(edge, pa.int32()).to_numpy().cumsum()
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), named)], ["conv_id", "turns"])

    return sequences.select(F.col("conv_id").cast("long"), "turns").mapInArrow(rows, "conv_id long, turns array<struct<name binary, size int>>")


PIECE = ["root", "depth", "turns"]


def _merged(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy(*PIECE).agg(F.sum("n").alias("n"), F.min("least").alias("least"))


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut the pieces of more than ``half`` turns there; equal parts are merged."""
    upper = F.struct("root", "depth", F.slice("turns", 1, half).alias("turns"))
    lower = F.struct(
        F.element_at("turns", half).getField("name").alias("root"), (F.col("depth") + half).alias("depth"),
        F.slice("turns", F.lit(half + 1), F.size("turns") - half).alias("turns"),
    )
    parts = pieces.where(F.size("turns") > half).select(F.inline(F.array(upper, lower)), "n", "least")
    return pieces.where(F.size("turns") <= half).unionByName(_merged(parts))


def _paths(pieces: DataFrame, half: int) -> DataFrame:
    """For each cut, the names from the top of its piece down to the cut."""
    names = F.transform(F.slice("turns", 1, half), lambda t: t.getField("name"))
    return pieces.where(F.size("turns") > half).select(F.concat(F.array("root"), names).alias("path")).distinct()


TOTALS = ["leaves", "saved"]


def _summed(df: DataFrame, by: str = "node") -> DataFrame:
    return df.groupBy(F.col(by).alias("node")).agg(*[F.sum(c).alias(c) for c in TOTALS])


def _members_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and comma-joined.

    Ids come in rows of at most ID_RANGE, and the digest reads them one after another, so a
    node where most conversations end needs no more memory than another.
    """
    some = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def rows(batches):
        node = digest = None

        def done():
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

        for batch in batches:
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if digest is not None and name == node:
                    digest.update(b",")
                else:
                    if digest is not None:
                        yield done()
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
        if digest is not None:
            yield done()

    return some.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(rows, "node binary, ends_sha256 string")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, with totals of all that follow it.

    Takes ``conv_id`` and ``turns`` as ``turn_sequences`` gives them; a conversation may have no
    turns. Returns for each node: ``conv_id``, the least id of the conversations that begin so
    (its members); ``depth`` in turns; ``parent_conv_id``; ``n_convs``, members; ``n_children``;
    ``n_leaves``, nodes without children from here down; ``saved_tokens``, characters that are
    stored once instead of for each member, from here down; and ``ends_sha256``, a digest of the
    ids of the members that end here. The root is the beginning without turns. Without
    conversations there are no rows.
    """
    all_ = stored(_named(sequences), "sequences")
    root = F.lit(ROOT).alias("root")
    pieces = all_.where(F.size("turns") > 0).select(
        root, F.lit(0).alias("depth"), "turns", F.lit(1).cast("long").alias("n"), F.col("conv_id").alias("least")
    )
    whole = all_.agg(F.max(F.size("turns")), F.count("*"), F.min("conv_id")).first()
    height = 1 << max(0, (whole[0] or 1) - 1).bit_length()
    pieces, levels = stored(_merged(pieces), "pieces"), []
    while height > 1:
        height //= 2
        levels.append((height, pieces))
        pieces = stored(_cut(pieces, height), "pieces")

    turn = F.col("turns")[0]
    edges = _merged(pieces).select("root", (F.col("depth") + 1).alias("depth"), turn.getField("name").alias("node"), turn.getField("size").alias("size"), "n", "least")
    edges = stored(edges, "edges")
    children = edges.groupBy(F.col("root").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = edges.join(children, "node", "left").select(
        "node", "root", "depth", "n", "least", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"), ((F.col("n") - 1) * F.col("size")).alias("saved"),
    )
    nodes = stored(nodes, "nodes")

    below, gains = stored(_summed(nodes, "root"), "below"), [nodes.select("node", *TOTALS)]
    for half, cut in reversed(levels):
        hung = _paths(cut, half).join(below, F.element_at("path", -1) == F.col("node")).drop("node")
        gains.append(hung.select(F.explode(F.slice("path", 2, half)).alias("node"), *TOTALS))
        top = hung.select(F.col("path")[0].alias("node"), *TOTALS)
        below = stored(_summed(below.unionByName(top)), "below")
    totals = _summed(reduce(DataFrame.unionByName, gains))

    def described(df: DataFrame, parent: Column) -> DataFrame:
        return df.select(
            "node", F.col("least").alias("conv_id"), F.col("depth").cast("long"), parent.cast("long").alias("parent_conv_id"), F.col("n").alias("n_convs"),
            "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        )

    # The root is one row of a few numbers.
    count, least = whole[1], whole[2]
    at_root = below.where(F.col("node") == F.lit(ROOT)).first()
    leaves, saved = (at_root["leaves"], at_root["saved"]) if at_root else (1, 0)
    begun = edges.where("depth = 1").count()
    tops = all_.sparkSession.createDataFrame(
        [(ROOT, least, 0, count, begun, leaves, saved)] if count else [],
        "node binary, least long, depth int, n long, n_children long, leaves long, saved long",
    )
    firsts = nodes.select(F.col("node").alias("root"), F.col("least").alias("first")).unionByName(tops.select(F.col("node").alias("root"), F.col("least").alias("first")))
    inner = nodes.drop(*TOTALS).join(totals, "node").join(firsts, "root")
    found = described(inner, F.col("first")).unionByName(described(tops, F.lit(None)))

    end = F.when(F.size("turns") > 0, F.element_at("turns", -1).getField("name")).otherwise(F.lit(ROOT))
    digests = _members_digest(all_.select(end.alias("node"), "conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return found.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("node")
