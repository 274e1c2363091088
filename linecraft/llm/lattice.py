"""Text likelihood under a subword lattice.

The pieces of an existing tokenizer vocabulary weigh every way to cut a word into pieces;
a forward recursion in log space sums over all cuts. Their probabilities start from the
vocabulary's own scores and are fitted to the words of the training documents. A word
that training has seen is one more edge of its lattice, from end to end.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linecraft.llm.arrays import BYTE_HASH, FOLD, FOLDED_HASH, gram_hash, holders, prefix, ragged, span_hash, words
from linecraft.llm.exchange import Known, answer, ask, conclude
from linecraft.llm.repeats import framed, unframed
from linecraft.llm.tables import Pack, bucket_of, buckets, dealt, packed, stored

#: Rounds of fitting.
ROUNDS = 2

Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]  # sorted hashes, lengths, log probabilities


def read_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece vocabulary, with every single byte besides.

    The scores are merge ranks; by Zipf's law a piece is as likely as one over its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    weight = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and b" " not in text[1:]:
            weight[text] = weight.get(text, 0) + 1 / (10 - model.get_score(i))
    texts = list(weight)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes = span_hash(prefix(BYTE_HASH[np.frombuffer(b"".join(texts), np.uint8)]), offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    p = np.array(list(weight.values()))[order]
    return hashes[order], np.diff(offsets)[order], np.log(p / p.sum())


class Lattice:
    """All cuts of many words at once. Words begin with a blank, like the vocabulary's."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, pieces: Pieces):
        hashes, lengths, self.log_p = pieces
        sums, maybe = prefix(BYTE_HASH[data]), holders(hashes, 1 << 20)
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        start, end, piece = [], [], []
        for n in range(1, int(lengths.max()) + 1):
            grams = gram_hash(sums, n)
            at = np.flatnonzero(maybe[(grams >> np.uint64(44)).astype(np.int64)])
            at = at[at + n <= offsets[word[at] + 1]]
            found = np.minimum(np.searchsorted(hashes, grams[at]), len(hashes) - 1)
            hit = (hashes[found] == grams[at]) & (lengths[found] == n)
            start.append(at[hit]), end.append(at[hit] + n), piece.append(found[hit])
        start, end, piece = map(np.concatenate, (start, end, piece))
        # Nodes are the places between bytes, one more than bytes in each word. Edges are
        # taken by where they start in their word, then by length: none of a step's edges
        # share a node.
        self.depth, length = start - offsets[word[start]], end - start
        order = np.lexsort((length, self.depth))
        shift = word[start[order]]
        self.start, self.end, self.piece = start[order] + shift, end[order] + shift, piece[order]
        step = self.depth[order] * (int(lengths.max()) + 1) + length[order]
        self.steps = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1])), len(step)) if len(step) else np.zeros(1, int)
        self.first, self.last = offsets[:-1] + np.arange(len(offsets) - 1), offsets[1:] + np.arange(len(offsets) - 1)

    def _sum(self, begin: np.ndarray, source: np.ndarray, target: np.ndarray, steps: list) -> np.ndarray:
        total = np.full(int(self.last[-1]) + 1 if len(self.last) else 0, -np.inf)
        total[begin] = 0
        for a, b in steps:
            to = target[a:b]
            total[to] = np.logaddexp(total[to], total[source[a:b]] + self.log_p[self.piece[a:b]])
        return total

    def forward(self) -> np.ndarray:
        """Log probability of every place's prefix of its word."""
        return self._sum(self.first, self.start, self.end, list(zip(self.steps[:-1], self.steps[1:])))

    def expected(self) -> np.ndarray:
        """How often each piece is expected in all words, over all cuts."""
        ahead = self.forward()
        behind = self._sum(self.last, self.end, self.start, list(zip(self.steps[:-1], self.steps[1:]))[::-1])
        whole = np.repeat(ahead[self.last], self.last - self.first + 1)
        share = np.exp(ahead[self.start] + self.log_p[self.piece] + behind[self.end] - whole[self.start])
        return np.bincount(self.piece, share, len(self.log_p))


def _held_out(ids: pa.Array, every: int) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % every == 0 for i in ids.to_pylist()], bool)


class Words:
    """The distinct words of a pack, dealt to buckets, and where they stand."""

    def __init__(self, pack: Pack, parts: int):
        self.starts, self.ends, firsts = words(pack.data, pack.offsets)
        hashes = span_hash(prefix(FOLDED_HASH[pack.data]), self.starts, self.ends)
        self.text = np.repeat(np.arange(len(pack)), np.diff(firsts))
        self.count = np.diff(firsts)
        self.keys, self.at, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        self.dealt = list(dealt(bucket_of(self.keys, parts), parts))


def _ask(pack: Pack, known: Known, parts: int, every: int):
    """A pack's distinct words, each with a blank before it, and their training counts."""
    own = Words(pack, parts)
    learned = np.bincount(own.word, ~_held_out(pack.ids, every)[own.text], len(own.keys)).astype(np.int64)
    data = np.append(FOLD[pack.data], np.uint8(32))
    for bucket, at in own.dealt:
        begin, length = own.starts[own.at[at]] - 1, own.ends[own.at[at]] - own.starts[own.at[at]] + 1
        body = data[ragged(begin, length)]
        body[np.cumsum(length) - length] = 32
        yield bucket, framed(length, body, learned[at])


def _distinct(questions: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct words of a bucket: bytes, offsets and counts; each asked word's place; words asked by each."""
    lengths, bodies, counts = zip(*(unframed(q, extra=True) for q in questions))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    body = np.concatenate(bodies)
    every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    coded = every.dictionary_encode()
    place = coded.indices.to_numpy()
    _, first = np.unique(place, return_index=True)
    length = np.diff(offsets)[first]
    total = np.bincount(place, np.concatenate(counts), len(first)).astype(np.int64)
    return body[ragged(offsets[first], length)], np.concatenate([[0], np.cumsum(length)]), total, place, [len(x) for x in lengths]


def _learn(table: pa.Table) -> pa.Table:
    """The words of a bucket that training has seen, with their numbers."""
    data, offsets, total, _, _ = _distinct([q.as_buffer() for q in table.column("question")])
    seen = np.flatnonzero(total)
    length = np.diff(offsets)[seen]
    row = [framed(length, data[ragged(offsets[seen], length)]), int(total.sum()), len(seen), int((total == 1).sum())]
    return pa.table([[x] for x in row], ["words", "tokens", "distinct", "once"])


def _fit(vocabulary: DataFrame, pieces: Pieces) -> Pieces:
    """Fit the pieces to the distinct training words, as new words are like those."""
    hashes, lengths, _ = pieces
    for _ in range(ROUNDS):
        shared = vocabulary.sparkSession.sparkContext.broadcast(pieces)

        def expected(batches, shared=shared):
            total = np.zeros(len(shared.value[0]))
            for batch in batches:
                for value in batch.column("words"):
                    length, data, _ = unframed(value.as_buffer())
                    if len(length):
                        total += Lattice(data, np.concatenate([[0], np.cumsum(length)]), shared.value).expected()
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        rows = vocabulary.select("words").mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        count = np.full(len(hashes), 0.01)
        for piece, n in sorted(rows):
            count[piece] += n
        pieces = hashes, lengths, np.log(count / count.sum())
    return pieces


def _reply(questions: list, pieces, known_share: float, n_words: int) -> list[bytes]:
    """Training count and log10 probability of each word asked for."""
    data, offsets, total, place, asked = _distinct(questions)
    lattice = Lattice(data, offsets, pieces.value)
    cuts = lattice.forward()[lattice.last]
    with np.errstate(divide="ignore"):
        whole = np.log(known_share * total / max(1, n_words))
        log_p = np.logaddexp(whole, np.log(1 - known_share) + cuts) / np.log(10)
    edges = np.concatenate([[0], np.cumsum(asked)])
    return [total[place[a:b]].tobytes() + log_p[place[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])]


def _score(pack: Pack, known: Known, parts: int, every: int, ends: int, tokens: int, distinct: int) -> pa.Table:
    own = Words(pack, parts)
    count, log_p = np.zeros(len(own.keys), np.int64), np.zeros(len(own.keys))
    for bucket, at in own.dealt:
        reply = known[0][bucket]
        count[at], log_p[at] = np.frombuffer(reply, np.int64, len(at)), np.frombuffer(reply, np.float64, len(at), 8 * len(at))
    per_text = lambda value: np.bincount(own.text, value[own.word], len(pack))
    smooth = lambda c: np.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1)))
    end = (ends + 0.1) / (tokens + 0.2)
    return pa.table(
        {
            "doc_id": pack.ids.cast(pa.int64()),
            "held_out": pa.array(_held_out(pack.ids, every)),
            "n_tokens": pa.array(own.count + 1, pa.int64()),
            "n_known": pa.array(per_text(count > 0).astype(np.int64) + (ends > 0)),
            "train_tokens": pa.array([tokens] * len(pack), pa.int64()),
            "base_score": pa.array(per_text(smooth(count)) + smooth(ends)),
            "score": pa.array(per_text(log_p) + own.count * np.log10(1 - end) + np.log10(end)),
        }
    )


def score_texts(docs: DataFrame, vocabulary: str | None = None, holdout: int = 10) -> DataFrame:
    """Log10 probability of each whole text under a subword lattice, beside a word model.

    Tokens are the words of a text (runs of anything but ASCII white space, A-Z taken as
    a-z) and one end. The models learn from all documents except those where the CRC-32 of
    the id as text is divisible by ``holdout``. ``vocabulary`` is a sentencepiece model
    file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id, held_out,
    n_tokens``, ``n_known`` tokens seen in training, ``train_tokens`` in all,
    ``base_score`` of a word model with 0.1 added to each count, and ``score``, the lattice's.

    A null or empty text is just an end. Documents without an id are learned from; rows
    that repeat one count each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = buckets(spark)
    packs = packed(docs)
    asked = stored(ask(packs, partial(_ask, parts=parts, every=holdout)), "words")
    learned = stored(asked.groupBy("bucket").applyInArrow(_learn, "words binary, tokens long, distinct long, once long"), "vocabulary")
    n_words, distinct, once = (x or 0 for x in learned.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first())
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % holdout == 0, F.lit(False))
    ends = docs.where(~held).count()
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = spark.sparkContext.broadcast(_fit(learned, pieces))
    # As many tokens are new as training words occur once.
    known_share = 1 - (once + 1) / (n_words + 2)
    replies = answer(asked, 0, partial(_reply, pieces=shared, known_share=known_share, n_words=n_words))
    sizes = {"ends": ends, "tokens": n_words + ends, "distinct": distinct + (ends > 0)}
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return conclude(packs, replies, partial(_score, parts=parts, every=holdout, **sizes), schema)
