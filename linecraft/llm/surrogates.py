"""Keyed surrogates for personal data, with DataFrame functions alone.

Each detected entity is enciphered within its own format: digits become digits, and letters
become letters of the same alphabet and case, vowels vowels. The cipher is a Feistel
network, a bijection, so two entities never share a surrogate, and one entity has the same
surrogate in every document under the same key. No name or mail address is its own surrogate. Numbers are enciphered without their
separators and names word by word, so other spellings of an entity stay the same entity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: A country's dialling code; none begins another.
CODE = "(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
_GAP = r"(?:\) ?|[ \x{A0}\x{202F}./-]?\(?)"
#: Phone numbers with a dialling code, by how many digits follow it.
_ABROAD = (
    rf"(?:\+|00 ?)(?:(?:1|7|44)(?: ?\(0\))?(?:{_GAP}[0-9]){{10}}|3[34](?: ?\(0\))?(?:{_GAP}[0-9]){{9}}"
    rf"|(?!1|7|44|3[34]){CODE}(?: ?\(0\))?(?:{_GAP}[0-9]){{7,12}})"
)
#: Those without: North American, with a leading zero as in most of Europe, and Spanish.
_AT_HOME = (
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[2-9][0-9]{9}"
    r"|0[1-9](?<gap>[ \x{A0}\x{202F}.-]?)[0-9]{2}(?:\k<gap>[0-9]{2}){3}|0[1-9][0-9]{8,10}"
    r"|\(?0[1-9][0-9]{1,3}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}"
    r"|[679][0-9]{2}(?: [0-9]{2}){3}|9[0-9] [0-9]{3} [0-9]{2} [0-9]{2}|[679][0-9]{2}(?: (?!000)[0-9]{3}){2}|[679][0-9]{8}"
)

_TITLE = (
    r"(?:Mrs?|Ms|Miss|Mx|Dra?|Prof|Professor|Sir|Dame|Rev|M(?=\.)|Mme|Mlle|Monsieur|Madame|Mademoiselle|Docteur|Doctora?|Doktor"
    r"|Herrn?|Frau|Señor(?:a|ita)?|Sr(?:a|ta)?|Don|Doña)\.? "
)
TITLES = f"^(?:{_TITLE})*"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
_PARTICLES = "(?:(?:de|del|la|las|los|der|den|di|da|van|von|zu) )*"

#: What counts as personal data, by kind; the first that fits decides.
ENTITIES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "phone": rf"(?<![0-9A-Za-z$€£])(?<![0-9][.,])(?:{_ABROAD}|{_AT_HOME})(?![0-9])",
    "number": r"(?<![0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9](?:[ -]?[0-9]){12,18})(?![0-9])",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})+{_PARTICLES}(?:\p{{Lu}}\. ?)*{_NAME}(?: (?:\p{{Lu}}\. )*(?:v[ao]n (?:de[rn]? )?)?{_NAME}){{0,2}}",
}
ANY = "|".join(ENTITIES.values())

#: Letters and digits that may stand for each other.
ALPHABETS = ["0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "àâäáãåæèéêëìîïíòôöóõøœùûüúÿý", "çñßšžčćđłńśźżřťďňğş", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]

ROUNDS = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _moved(part: Column, by: Callable[[Column, int], Column]) -> Column:
    """Move each letter or digit along its alphabet: ``by`` says how far, from its place and the alphabet's length."""

    def move(c: Column, i: Column) -> Column:
        out = c
        for letters in (a for low in ALPHABETS for a in dict.fromkeys((low, low.upper().replace("SS", "ẞ")))):
            at = F.position(c, F.lit(letters))
            out = F.when(at > 0, F.substring(F.lit(letters), (at - 1 + by(i, len(letters))) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), move), "")


def _shifted(part: Column, digest: Column, back: bool) -> Column:
    """Move each letter or digit as far as the digest says, or back again."""

    def by(d: Column, i: Column, size: int) -> Column:
        n = F.conv(F.substring(d, i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int") % size
        return size - n if back else n

    return _let(digest, lambda d: _moved(part, lambda i, size: by(d, i, size)))


def encipher(text: Column, key: str) -> Column:
    """Another string of the same format; distinct strings of a format stay distinct.

    Between the network and its inverse every letter takes a step along its alphabet. So no
    string with a letter or digit of an alphabet stays as it is.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    state = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(n: int, back: bool) -> Callable[[Column], Column]:
        digest = lambda other: F.sha2(F.concat(F.lit(f"{key}:{n}:"), F.lower(other)), 256)
        if n % 2:
            return lambda s: F.struct(_shifted(s.a, digest(s.b), back).alias("a"), s.b.alias("b"))
        return lambda s: F.struct(s.a.alias("a"), _shifted(s.b, digest(s.a), back).alias("b"))

    step = int(hashlib.sha256(f"{key}:step".encode()).hexdigest(), 16)
    by = lambda i, size: F.lit(1 + step % (size - 1))
    for n in range(ROUNDS):
        state = _let(state, turn(n, False))
    state = _let(state, lambda s: F.struct(_moved(s.a, by).alias("a"), _moved(s.b, by).alias("b")))
    for n in reversed(range(ROUNDS)):
        state = _let(state, turn(n, True))
    return _let(state, lambda s: F.concat(s.a, s.b))


def _address(ip: Column, key: str) -> Column:
    """Another valid address: the two halves, as numbers, in a Feistel network."""
    octets = F.transform(F.split(ip, r"\."), lambda o: o.cast("int"))
    state = _let(octets, lambda o: F.struct((o[0] * 256 + o[1]).alias("a"), (o[2] * 256 + o[3]).alias("b")))

    def turn(n: int) -> Callable[[Column], Column]:
        digest = lambda x: F.sha2(F.concat_ws(":", F.lit(key), F.lit(n), x), 256)
        by = lambda x: F.conv(F.substring(digest(x), 1, 4), 16, 10).cast("int")
        return lambda s: F.struct(s.b.alias("a"), ((s.a + by(s.b)) % 65536).alias("b"))

    for n in range(ROUNDS):
        state = _let(state, turn(n))
    high, low = lambda x: F.floor(x / 256), lambda x: x % 256
    return _let(state, lambda s: F.concat_ws(".", high(s.a), low(s.a), high(s.b), low(s.b)))


def _digits(digits: Column, key: str) -> Column:
    """As many other digits; the first one isn't 0, and its surrogate neither."""
    high = F.ceil(F.length(digits) / 2).cast("int")
    low = F.length(digits) - high
    whole = lambda text: F.concat(F.lit("0"), text).cast("long")
    power = lambda n: F.pow(F.lit(10.0), F.greatest(n, F.lit(0))).cast("long")
    a, b = F.substring(digits, F.lit(1), high), F.substring(digits, high + 1, low)
    state = F.struct(whole(a).alias("a"), whole(b).alias("b"), power(high - 1).alias("least"), power(low).alias("size"))

    def turn(n: int) -> Callable[[Column], Column]:
        digest = lambda x: F.sha2(F.concat_ws(":", F.lit(key), F.lit(n), x), 256)
        by = lambda x: F.conv(F.substring(digest(x), 1, 15), 16, 10).cast("long")
        first = lambda s: s.least + (s.a - s.least + by(s.b)) % (s.least * 9)
        second = lambda s: (s.b + by(s.a)) % s.size
        return lambda s: F.struct(
            (s.a if n % 2 else first(s)).alias("a"), (second(s) if n % 2 else s.b).alias("b"), s.least.alias("least"), s.size.alias("size")
        )

    for n in range(ROUNDS):
        state = _let(state, turn(n))
    return _let(state, lambda s: F.concat(s.a.cast("string"), F.lpad(s.b.cast("string"), low, F.lit("0"))))


def _number(entity: Column, key: str, head: str) -> Column:
    """The number with all digits behind ``head`` enciphered, in its own format."""

    def filled(digits: Column) -> Column:
        state = F.struct(F.lit("").alias("done"), F.lit(1).alias("at"))
        step = lambda s, c: F.struct(
            F.concat(s.done, F.when(c.between("0", "9"), F.substring(digits, s.at, F.lit(1))).otherwise(c)).alias("done"),
            F.when(c.between("0", "9"), s.at + 1).otherwise(s.at).alias("at"),
        )
        return F.aggregate(F.split(entity, ""), state, step, lambda s: s.done)

    def replaced(plain: Column) -> Column:
        kept = F.regexp_extract(plain, head, 0)
        rest = _let(F.substring(plain, F.length(kept) + 1, F.length(plain)), lambda d: _digits(d, key))
        return _let(F.concat(F.regexp_replace(kept, r"\+", ""), rest), filled)

    return _let(F.regexp_replace(entity, "[^0-9+]", ""), replaced)


def _name(entity: Column, key: str) -> Column:
    """The name with each capitalised word enciphered; words of four letters or more keep the last one."""
    title = F.regexp_extract(entity, TITLES, 0)
    words = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), r"(?<=[^\p{L}\p{M}])|(?=[^\p{L}\p{M}])", -1)
    changed = lambda w: F.when(F.length(w) < 4, F.length(w)).otherwise(F.length(w) - 1)
    other = lambda w: F.concat(encipher(F.substring(w, F.lit(1), changed(w)), key), F.substring(w, changed(w) + 1, F.length(w)))
    return F.concat(title, F.array_join(F.transform(words, lambda w: F.when(w.rlike(r"^\p{Lu}[\p{L}\p{M}]"), other(w)).otherwise(w)), ""))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity. What tells its type, country or gender stays: an
    address's top-level domain, a dialling code, leading zeros, a title, initials and the
    last letter of a name's longer words."""
    is_ = lambda kind: entity.rlike(f"^(?:{ENTITIES[kind]})$")
    top = r"\.[^.]*$"
    return (
        F.when(is_("email"), F.concat(encipher(F.regexp_replace(entity, top, ""), key), F.regexp_extract(entity, top, 0)))
        .when(is_("ip"), _address(entity, key))
        .when(entity.rlike(r"^\p{L}"), _name(entity, key))
        .when(is_("phone"), _number(entity, key, rf"^(?:(?:\+|00){CODE})?0*"))
        .otherwise(_number(entity, key, "^0*"))
    )


def _pattern(text: Column) -> Column:
    """What to replace in a text: all entities, and the words of its names wherever they stand."""
    names = F.transform(F.regexp_extract_all(text, F.lit(ENTITIES["name"]), F.lit(0)), lambda n: F.regexp_replace(n, TITLES, ""))
    words = F.array_distinct(F.regexp_extract_all(F.array_join(names, " "), F.lit(r"\p{Lu}[\p{L}\p{M}]+"), F.lit(0)))
    start, end = ANY + r"|(?<![\p{L}\p{M}])(?=\p{Lu})(?iu:", r")(?![\p{L}\p{M}])"
    mention = lambda w: F.concat(F.lit(start), F.array_join(w, "|"), F.lit(end))
    return _let(words, lambda w: F.when(F.size(w) > 0, mention(w)).otherwise(F.lit(ANY)))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by surrogates, and count it in ``n_entities``.

    Finds e-mail and IP addresses, phone numbers, card and identity numbers, names after a
    title, and every other mention of a word of such a name in the same text. The ``key`` is a secret: whoever has it can undo the replacement. Other
    columns stay; one named ``n_entities`` is replaced. A null text stays null, with no
    entities. Each row is treated alone, so repeated rows stay equal.
    """

    def known(pattern: Column) -> Column:
        found = F.regexp_extract_all("text", pattern, F.lit(0))
        return _let(F.struct(found.alias("found"), F.split("text", pattern, -1).alias("gaps")), joined)

    def joined(x: Column) -> Column:
        parts = F.transform(x.found, lambda e, i: F.concat(surrogate(e, key), F.get(x.gaps, i + 1)))
        return F.struct(F.concat(F.get(x.gaps, F.lit(0)), F.array_join(parts, "")).alias("text"), F.size(x.found).cast("long").alias("n"))

    clean = F.struct(F.col("text"), F.lit(0).cast("long").alias("n"))
    new = F.when(F.col("text").rlike(ANY), _let(_pattern(F.col("text")), known)).otherwise(clean)
    return docs.withColumn("_new", new).withColumns({"text": F.col("_new").text, "n_entities": F.col("_new").n}).drop("_new")


def collisions(entities: DataFrame, key: str) -> DataFrame:
    """Surrogates that different entities share, ignoring case; there should be none."""
    pairs = entities.select(F.lower("entity").alias("entity"), F.lower(surrogate(F.col("entity"), key)).alias("surrogate")).distinct()
    return pairs.groupBy("surrogate").agg(F.count("*").alias("n")).where("n > 1")
