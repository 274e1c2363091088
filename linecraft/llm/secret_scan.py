"""Finding passwords, keys and tokens left in texts.

Well-known forms are found by pattern. Beyond them, a string that stands in a sensitive
context is measured by its novelty: the bytes it adds to a zstandard frame that already
knows the text around it and a dictionary of usual identifiers. Names and words compress
to little; random strings don't.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F, types as T

from linecraft.llm.tables import slices

#: Base kinds, in the order that breaks ties between spans: pattern and least length of
#: the value. A match with a shorter value is dropped, and the search goes on after it.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
NOVEL = "novel"

#: A string that may be a secret, and what the text before it ends in if it is in a
#: sensitive context: a word that suggests one, at most ``REACH`` characters before.
_CANDIDATE = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
REACH = 40
_SENSITIVE = re.compile(rf"(?:key|secret|token|auth|bearer|credential|private|passw|pwd)[^\n]{{0,{REACH}}}\Z", re.I | re.A)
_LONGEST_WORD = len("credential")

#: Characters on each side of a string that its novelty is measured against.
AROUND = 256

#: Usual parts of identifiers, which a long but harmless name is made of.
IDENTIFIERS = b"""access account address admin application argument array async authorization
base64 bearer buffer callback certificate client color config connection content context
controller count credential current data database date default delete description destination
development dictionary document element endpoint environment error example exception expected
factory false field filename format function generator get global handler header height helper
host hostname http https identifier image implementation import index initialize input instance
integer interface internal iterator java keyword length library listener local location manager
message metadata method module name namespace null number object offset operation option order
output package parameter parent parser password path pattern permission placeholder pointer
position previous private process production project property protected protocol provider public
query reader reference register remote repository request required resource response result
return schema script secret security select sequence server service session setting signature
size source standard start state static status storage stream string structure target template
test text thread timeout timestamp token transaction transform true type undefined unique update
upload user username utility validator value variable version visible width window writer
ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"""

_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("value", T.LongType()),
]))


#: Where the parts of an identifier meet: at separators, and before a capital after a small letter.
_SEAM = re.compile("[+/_=-]+|(?<=[a-z])(?=[A-Z][a-z])")


class Novelty:
    """Share of a string's length that it adds to the compressed text around it.

    The string is written as an identifier's parts, in lower case, as the dictionary has them.
    """

    def __init__(self, identifiers: bytes = IDENTIFIERS):
        known = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._press = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    def __call__(self, around: str, candidate: str) -> float:
        base, value = around.lower().encode("utf-8", "replace"), _SEAM.sub(" ", candidate).lower().encode()
        return (len(self._press.compress(base + b"\n" + value)) - len(self._press.compress(base + b"\n"))) / len(candidate)


def _around(text: str, start: int, end: int) -> str:
    """The text on both sides of a string, with other occurrences of the string blanked.

    A secret that is repeated nearby is no less a secret.
    """
    value, reach = text[start:end], AROUND + end - start
    blank = " " * len(value)
    before = text[max(0, start - reach) : start].replace(value, blank)
    return before[-AROUND:] + text[end : end + reach].replace(value, blank)[:AROUND]


def spans(text: str, novelty: Novelty, least: float) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of each secret, by start and kind."""
    found = []
    for rank, (kind, (pattern, shortest)) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, kind, m.end(), m.start(1)) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= shortest]
    # Spans joined where they overlap, so that one look tells whether a string touches any.
    begins, ends = [], []
    for start, _, _, end, _ in sorted(found):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            begins.append(start)
            ends.append(end)
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        last = bisect_right(begins, end - 1) - 1
        if last >= 0 and ends[last] > start or not _SENSITIVE.search(text[max(0, start - REACH - _LONGEST_WORD) : start]):
            continue
        # Small letters alone are a long word of some language, which no dictionary may know.
        plain = m[0][1:].isalpha() and m[0][1:].islower()
        if not plain and novelty(_around(text, start, end), m[0]) >= least:
            found.append((start, len(PATTERNS), NOVEL, end, start))
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def find_secrets(docs: DataFrame, least_novelty: float = 0.6, columns: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, the spans of all secrets in ``text``, to the documents.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive), and where
    its ``value`` begins: an assignment's span also holds the name. ``novel`` ones add at
    least ``least_novelty`` of their length to the compressed text around them.

    Keeps the documents' ``columns`` (all by default), except one named ``secrets``. A null
    or empty text has no secrets. Each row stands alone, repeated ones too.
    """
    fields = [f for f in docs.schema.fields if f.name != "secrets" and (columns is None or f.name in columns)]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
    names = [f.name for f in fields]

    def rows(batches):
        novelty = Novelty()
        for batch in slices(batches):
            found = [
                [dict(zip(("kind", "start", "end", "value"), x)) for x in spans(text or "", novelty, least_novelty)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(found, kind)], [*names, "secrets"])

    return docs.mapInArrow(rows, T.StructType([*fields, T.StructField("secrets", _SPANS)]))


def written(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with the value of each secret replaced; overlapping ones count as one."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(so_far: Column, s: Column) -> Column:
        new = F.concat(so_far.done, F.substring(text, (so_far.at + 1).cast("int"), (s.value - so_far.at).cast("int")), F.lit(mask))
        return F.struct(
            F.when(s.value >= so_far.at, new).otherwise(so_far.done).alias("done"), F.greatest(so_far.at, s.end).alias("at")
        )

    rest = lambda s: F.concat(s.done, F.substring(text, (s.at + 1).cast("int"), F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, state, step, rest)).otherwise(text)
