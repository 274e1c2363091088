"""Near-copies by the exact Jaccard similarity of word shingles.

A parity-sketch join: each document's shingles are dealt to the words of a sketch and
XORed there. Every shingle that only one of two documents has changes at most one word,
so the words in which two sketches differ are a lower bound for the symmetric difference.
By the pigeonhole principle similar documents share one of their first few words, taken
rarest first; they meet there, a one-bit parity sketch discards pairs that are too far
apart, and the rest is verified on the sets themselves.

Documents with equal shingle sets form a class and are compared once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from linecraft.llm.arrays import FOLDED_HASH, mix, prefix, ragged, span_hash, words
from linecraft.llm.components import connected
from linecraft.llm.exchange import answer, ask
from linecraft.llm.repeats import framed, unframed
from linecraft.llm.tables import Pack, bucket_of, buckets, dealt, packed, stored, unpacked

#: Shingles for each 64-bit word of a parity sketch, at most. Its length is a power of two: a
#: longer sketch folds to a shorter one by XOR of its halves. A bit for each shingle tells
#: unrelated sets apart, as half the bits differ then and similar sets differ in 2/7.
PARITY = 64

#: The same of the fine sketch, which also tells copies of one original apart that are less
#: similar to each other than to it: sets below a similarity of 0.73 seldom pass for 0.75.
FINE = 16

#: Slots of the table of common shingles, by the top bits of their hashes: 1 MB in all.
SLOTS = 1 << 20

#: A shingle is common in a pack if so many of its documents have it.
COMMON = 8

#: Members of a group, and shingles in all, that one block holds; larger groups are compared by pairs of blocks.
BLOCK, BLOCK_SHINGLES = 4096, 1 << 24


class Sets:
    """The distinct shingles of each text of a pack, end to end, with a class for each text."""

    def __init__(self, pack: Pack, n: int):
        starts, ends, firsts = words(pack.data, pack.offsets)
        values = span_hash(prefix(FOLDED_HASH[pack.data]), starts, ends)
        length = np.diff(firsts)
        count = np.where(length >= n, length - n + 1, np.minimum(length, 1))
        begin = ragged(firsts[:-1], count)
        text = np.repeat(np.arange(len(pack)), count)
        hashes = span_hash(prefix(values), begin, np.minimum(begin + n, firsts[1:][text]))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.edge = np.searchsorted(self.text, np.arange(len(pack) + 1))
        self.size = np.diff(self.edge)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes + np.uint64(1)))])
        self.class_ = mix(total[self.edge[1:]] - total[self.edge[:-1]] + self.size.astype(np.uint64)).view(np.int64)

    def of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of some texts, and the place in ``texts`` that each belongs to."""
        return self.hashes[ragged(self.edge[texts], self.size[texts])], np.repeat(np.arange(len(texts)), self.size[texts])

    def parity(self, texts: np.ndarray, shingles: int) -> pa.Array:
        """Bit sketches of some texts, in which every shingle flips one bit."""
        words_ = 1 << np.maximum(2, np.ceil(np.log2(np.maximum(1, self.size[texts]) / shingles)).astype(np.int64))
        edge = np.concatenate([[0], np.cumsum(words_)])
        hashes, owner = self.of(texts)
        bit, out = mix(hashes), np.zeros(edge[-1], np.uint64)
        word = (bit >> np.uint64(6)).astype(np.int64) & (words_[owner] - 1)
        np.bitwise_xor.at(out, edge[owner] + word, np.uint64(1) << (bit & np.uint64(63)))
        return pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.array(out.view(np.int64)))


def _classes(packs: DataFrame, n: int) -> DataFrame:
    """Each text's id, place, class and set size. The first text of a class in its pack also has
    the class's parity sketches, and one row of each pack the pack's common shingles."""

    def rows(batches):
        for batch in batches:
            for number, pack in unpacked(batch):
                sets = Sets(pack, n)
                slots, times = np.unique(sets.hashes, return_counts=True)
                common = np.unique(slots[times >= COMMON] >> np.uint64(44)).astype(np.int64)
                first = np.unique(sets.class_, return_index=True)[1]
                place = np.full(len(pack), -1)
                place[first] = np.arange(len(first))
                parity, fine = (sets.parity(first, k).take(pa.array(place, mask=place < 0)) for k in (PARITY, FINE))
                yield pa.RecordBatch.from_arrays(
                    [
                        pack.ids, pa.array([number] * len(pack), pa.int64()), pa.array(np.arange(len(pack))), pa.array(sets.class_, pa.int64()),
                        pa.array(sets.size, pa.int64()), parity, fine, pa.array([common] + [None] * (len(pack) - 1), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "pack", "place", "class", "n_shingles", "parity", "fine", "common"],
                )

    return packs.mapInArrow(rows, "doc_id long, pack long, place long, class long, n_shingles long, parity array<long>, fine array<long>, common array<long>")


def _bands(limit: int, similarity: float) -> np.ndarray:
    """Largest set size of each band. A set's partners are in its band or the next ones."""
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, int(edges[-1] / similarity)))
    return np.array(edges)


def _first_words(sets: Sets, texts: np.ndarray, up: int, common: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch words by which some texts meet others of their band or the next.

    Two sets of a and b shingles are similar if at most (a + b) * far differ, so of all
    words in a fixed order, so many and one more hold one that both have.
    """
    far = (1 - similarity) / (1 + similarity) + 1e-9
    size = sets.size[texts]
    edges = _bands(int(size.max(initial=1)) * 2, similarity)
    band = np.searchsorted(edges, size) + up
    partner = np.minimum(edges[band], (size / similarity + 1e-9).astype(np.int64))
    differ = ((size + partner) * far).astype(np.int64)
    use = differ > 0 if not up else (differ > 0) & (partner > edges[band - 1])
    texts, band, differ = texts[use], band[use], differ[use]
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)

    hashes, owner = sets.of(texts)
    width = (edges[band] + 64).astype(np.uint64)
    place = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % width[owner]).astype(np.int64)
    order = np.argsort((owner << 40) | place, kind="stable")
    hashes, owner, place = hashes[order], owner[order], place[order]
    head = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])))
    word = np.bitwise_xor.reduceat(hashes, head)
    usual = np.minimum.reduceat(common[(hashes >> np.uint64(44)).astype(np.int64)], head)
    owner, place = owner[head], place[head]
    name = lambda who, where: mix((band[who].astype(np.uint64) << np.uint64(40)) + where.astype(np.uint64) + np.uint64(1))
    key = mix(word ^ name(owner, place))
    order = np.lexsort((key, usual, owner))
    begin = np.searchsorted(owner, np.arange(len(texts) + 1))
    chosen = order[np.arange(len(owner)) - begin[owner] <= differ[owner]]
    keys, owners = [key[chosen]], [owner[chosen]]
    # Empty words come last in the order; only a set crowded into few words needs them.
    for short in np.flatnonzero(np.diff(begin) <= differ):
        free = np.setdiff1d(np.arange(int(width[short])), place[begin[short] : begin[short + 1]])
        free = free[: differ[short] + 1 - (begin[short + 1] - begin[short])]
        owners.append(np.full(len(free), short))
        keys.append(name(owners[-1], free))
    return np.concatenate(keys), texts[np.concatenate(owners)]


def _meet(pack: Pack, known: dict, n: int, parts: int, similarity: float, common):
    """The keys of a pack's classes, with the class of each."""
    sets = Sets(pack, n)
    _, texts = np.unique(sets.class_, return_index=True)
    found = [_first_words(sets, texts, up, common.value, similarity) for up in (0, 1)]
    keys, texts = (np.concatenate(x) for x in zip(*found))
    for bucket, at in dealt(bucket_of(keys, parts), parts):
        at = at[np.argsort(texts[at], kind="stable")]
        owner, times = np.unique(texts[at], return_counts=True)
        yield bucket, framed(times, keys[at].view(np.uint8), sets.class_[owner])


def _groups(asked: DataFrame) -> DataFrame:
    """Classes that share a key, once for each distinct group."""

    def one(table: pa.Table) -> pa.Table:
        times, keys, owners = zip(*(unframed(q.as_buffer(), extra=True) for q in table.column("question")))
        keys = np.concatenate([k.view(np.uint64) if not k.ctypes.data % 8 else np.frombuffer(k.tobytes(), np.uint64) for k in keys])
        owner = np.repeat(np.concatenate(owners), np.concatenate(times))
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        new_key = np.append(True, keys[1:] != keys[:-1])
        distinct = new_key | np.append(True, owner[1:] != owner[:-1])
        new_key, owner = new_key[distinct], owner[distinct]
        head = np.append(np.flatnonzero(new_key), len(owner))
        size = np.diff(head)
        name = span_hash(prefix(mix(owner.view(np.uint64))), head[:-1], head[1:]).view(np.int64)
        _, first = np.unique(name, return_index=True)
        first = first[size[first] > 1]
        members = owner[ragged(head[first], size[first])]
        offsets = np.concatenate([[0], np.cumsum(size[first])])
        return pa.table([pa.array(name[first]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(members))], ["name", "members"])

    groups = asked.groupBy("bucket").applyInArrow(one, "name long, members array<long>")
    return groups.dropDuplicates(["name"])


def _sets(packs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The shingles of some classes; ``wanted`` has the pack and place of a text of each."""
    names = ["class", "shingles"]

    def rows(batches):
        for batch in batches:
            for (_, pack), places in zip(unpacked(batch), batch.column("places")):
                sets = Sets(pack.only(places.values.to_numpy()), n)
                lists = pa.ListArray.from_arrays(pa.array(sets.edge, pa.int32()), pa.array(sets.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(sets.class_), lists], names)

    by_pack = wanted.groupBy("pack").agg(F.collect_list("place").alias("places"))
    return packs.join(by_pack, "pack").mapInArrow(rows, "class long, shingles array<long>")


def _close(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Those pairs whose parity sketches differ no more than similar sets can."""
    far = (1 - similarity) / (1 + similarity) + 1e-9
    side = lambda name: classes.select(F.col("class").alias(name), F.struct("size", "parity").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    a, b = F.col("of_a"), F.col("of_b")

    def folded(x: Column, to: Column) -> Column:
        n = F.size(to)
        return F.when(F.size(x) > n, F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), lambda p, q: p.bitwiseXOR(q))).otherwise(x)

    differ = F.aggregate(F.zip_with(folded(a.parity, b.parity), folded(b.parity, a.parity), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    alike = F.least(a.size, b.size) >= (similarity - 1e-9) * F.greatest(a.size, b.size)
    return both.where(F.when(alike, differ <= (a.size + b.size) * far)).select("a", "b")


def _similar(packs: DataFrame, pairs: DataFrame, classes: DataFrame, n: int, similarity: float) -> DataFrame:
    """Those pairs of classes whose sets are similar, judged on the sets."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = stored(_sets(packs, classes.select("class", "pack", "place").join(used, "class"), n), "sets")
    side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    # As long integers, since the products of large sets exceed 32 bits.
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    union = F.size("of_a") + F.size("of_b") - shared
    return stored(both.where(shared * F.lit(10000) >= F.lit(round(similarity * 10000)) * union).select("a", "b"), "links")


def _fold(sketches: list[np.ndarray]) -> np.ndarray:
    """Parity sketches folded to the length of the shortest."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in sketches])


def _blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of each group, once for each pair of the group's blocks that holds them."""
    count = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    blocks = members.join(classes.select("class", "size"), "class").groupBy("name").agg(F.ceil(count).alias("blocks"))
    dealt_ = members.join(blocks, "name").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    paired = dealt_.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        paired.join(classes.select("class", "size", F.col("fine").alias("parity")), "class")
        .groupBy("name", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("label", "class", "size", "block", "parity")).alias("members"))
    )


def _across(blocks: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """Pairs within a group that aren't connected yet and whose parity sketches are close.

    With ``nearest`` each member has one such pair in a block at most, that of the closest sketch.
    """
    far = (1 - similarity) / (1 + similarity) + 1e-9

    def rows(batches):
        for batch in batches:
            for group, low, high in zip(*(batch.column(c) for c in ("members", "low", "high"))):
                m = pa.RecordBatch.from_struct_array(group.values)
                label, class_, size, block = (m.column(c).to_numpy(zero_copy_only=False) for c in ("label", "class", "size", "block"))
                parity = _fold([p.values.to_numpy().view(np.uint64) for p in m.column("parity")])
                _, part, times = np.unique(label, return_inverse=True, return_counts=True)
                order = np.lexsort((part, -times[part]))
                edges = np.append(np.flatnonzero(np.append(True, np.diff(part[order]) != 0)), len(order))
                for a, b in zip(edges[1:-1], edges[2:]):
                    for i in order[a:b]:
                        others = order[:a]
                        if low != high:
                            others = others[block[others] != block[i]]
                        differ = np.bitwise_count(parity[others] ^ parity[i]).sum(axis=1)
                        close = np.flatnonzero(differ <= (size[others] + size[i]) * far)
                        if nearest and len(close):
                            close = close[[differ[close].argmin()]]
                        others = class_[others[close]]
                        if len(others):
                            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(others, class_[i])), pa.array(np.maximum(others, class_[i]))], ["a", "b"])

    return blocks.mapInArrow(rows, "a long, b long")


def near_copies(docs: DataFrame, similarity: float = 0.75, n: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Words are runs of anything but ASCII white space, A-Z taken as a-z; a document's set
    holds its distinct runs of ``n`` words, or its whole text if that has fewer. Two
    documents are linked if the Jaccard similarity of their sets is ``similarity`` or more.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_shingles, component_id``, one row
    per input row, where ``component_id`` is the least id reachable by links. A null or
    blank text has no shingles and is linked with nothing. Rows that repeat an id are
    documents of their own; those without one have the component of what they resemble,
    or null. Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = buckets(spark)
    packs = packed(docs)
    texts = stored(_classes(packs, n), "classes")
    slots = texts.select(F.explode("common").alias("slot")).groupBy("slot").count().collect()
    common = np.zeros(SLOTS, np.int32)
    common[[r["slot"] for r in slots]] = [r["count"] for r in slots]
    asked = ask(packs, partial(_meet, n=n, parts=parts, similarity=similarity, common=spark.sparkContext.broadcast(common)))
    groups = _groups(asked)

    # Groups that share their first member mostly share the others too, so they become one.
    member = groups.select(F.element_at("members", 1).alias("name"), F.explode("members").alias("class")).distinct()
    member = stored(member, "groups")
    holders = texts.where("parity is not null").select("class", "pack", "place", F.col("n_shingles").alias("size"), "parity", "fine")
    classes = stored(holders.join(member.select("class").distinct(), "class").dropDuplicates(["class"]), "candidates")

    # First compare each group's members with its first one, which connects most of them.
    star = member.where("name != class").select(F.col("name").alias("a"), F.col("class").alias("b"))
    near = stored(_close(star, classes, similarity), "pairs")
    labels = connected(_similar(packs, near, classes, n, similarity))
    # Then compare what a group still holds of different components: each member with the closest
    # one first. That connects most of them too, so few are left of which all pairs count.
    tried = star
    for nearest in (True, False):
        told = member.join(labels, member["class"] == labels["node"], "left").select("name", "class", F.coalesce("label", "class").alias("label"))
        told = stored(told, "members")
        open_ = told.groupBy("name").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("name")
        pairs = _across(_blocks(told.join(open_, "name"), classes), similarity, nearest).distinct()
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = tried.union(pairs)
        labels = connected(_similar(packs, pairs, classes, n, similarity), labels)

    named = texts.join(labels, texts["class"] == labels["node"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "class")).alias("label")
    )
    least = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
