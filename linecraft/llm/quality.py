"""Line-first cleaning with DataFrame functions alone.

Each line is judged by itself: navigation, boilerplate and symbols go. What is
left of a document then decides on the document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

#: A word is a run of anything but ASCII white space.
SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Between the entries of a menu; a line of short entries is navigation.
SEPARATOR, ENTRIES, ENTRY_WORDS = r"[|>»·]", 4, 4
#: Phrases of page furniture in English, French, German and Spanish.
BOILERPLATE = (
    r"(?iu)all rights reserved|terms of (?:use|service)|privacy policy|cookies?\b.{0,40}\b(?:accept|policy|settings)"
    r"|enable javascript|lorem ipsum|click here|subscribe to our|skip to (?:main )?content"
    r"|tous droits réservés|conditions (?:générales )?d['’]utilisation|politique de confidentialité|cliquez ici"
    r"|abonnez-vous à notre|aller au contenu|activer javascript"
    r"|alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|hier klicken|klicken sie hier"
    r"|abonnieren sie unseren|zum inhalt springen|javascript aktivieren"
    r"|todos los derechos reservados|(?:términos|condiciones) de uso|política de privacidad|haga clic aquí"
    r"|suscríbe(?:te|se) a nuestr[ao]|saltar al contenido|activar javascript"
)
#: Each of those phrases has one of these parts, which are quicker to look for.
BOILERPLATE_PARTS = [
    "rights reserved", "terms of ", "privacy policy", "cookie", "javascript", "lorem ipsum", "click here", "subscribe to our", "skip to ",
    "droits réservés", "utilisation", "confidentialité", "cliquez ici", "abonnez-vous", "aller au contenu",
    "rechte vorbehalten", "nutzungsbedingungen", "datenschutzerklärung", "klicken", "abonnieren sie", "zum inhalt",
    "derechos reservados", " de uso", "política de privacidad", "haga clic", "suscríbe", "saltar al contenido",
]
#: So many lines in a row of few words each, none with punctuation, are a menu.
MENU_LINES, MENU_WORDS = 5, 3
#: A line is boilerplate if it has one of these phrases for every so many words. A long
#: paragraph may mention one.
BOILERPLATE_WORDS = 20
#: More symbols than this for each word make a line noise.
MOST_SYMBOLS = 0.5
#: A line needs a sentence end if it has so many words; one of headings doesn't.
PUNCTUATED_WORDS, PUNCTUATION = 30, r"[.!?:;,…。]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in a window of words that occurs twice or more in the array."""
    places = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.element_at(words, i + k) for k in range(window))))

    def covered(sorted_: Column) -> Column:
        same = lambda k, other: F.get(sorted_, other).hash == F.get(sorted_, k).hash
        again = F.transform(
            sorted_,
            lambda x, k: F.when(F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)), x.place),
        )
        at = F.array_sort(F.filter(again, lambda p: p.isNotNull()))
        step = lambda s, p: F.struct((s.n + F.least(p + window - s.end, F.lit(window))).alias("n"), (p + window).alias("end"))
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda s: s.n)

    def found(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(F.array_sort(pairs), covered)).otherwise(0)

    return F.when(F.size(words) > window, _let(hashes, found)).otherwise(0).cast("long")


def good_line(line: Column, furnished: Column) -> Column:
    """Whether a line reads like text rather than page furniture; ``furnished`` says if its text may hold boilerplate."""
    letters = F.length(F.regexp_replace(line, r"[^\p{L}\p{M}]+", ""))
    solid = F.length(F.regexp_replace(line, SPACE, ""))
    words, entries = _count(line, WORD), _count(line, SEPARATOR) + 1
    navigation = (entries >= ENTRIES) & (words - entries < ENTRY_WORDS * entries)
    endless = (words >= PUNCTUATED_WORDS) & ~line.rlike(PUNCTUATION)
    noisy = _count(line, SYMBOL) > F.greatest(F.lit(3), MOST_SYMBOLS * words)
    boilerplate = furnished & line.rlike(BOILERPLATE) & (_count(line, BOILERPLATE) * BOILERPLATE_WORDS >= words)
    return (letters * 2 >= solid) & (solid > 0) & ~navigation & ~noisy & ~endless & ~boilerplate


def _outside_menus(lines: Column) -> Column:
    """The lines that aren't part of a menu with one entry per line."""
    entry = rf"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D.!?:;,…。]++){{1,{MENU_WORDS}}}[\x20\x09-\x0D]*+$"
    marks = F.array_join(F.transform(lines, lambda x: F.when(x.rlike(entry), "m").otherwise("-")), "")
    runs = "|".join(f"(?<=m{{{k}}})m(?=m{{{MENU_LINES - 1 - k}}})" for k in range(MENU_LINES))
    without = lambda marked: F.filter(lines, lambda x, i: F.get(marked, i) != "x")
    return F.when(marks.rlike(f"m{{{MENU_LINES}}}"), _let(F.split(F.regexp_replace(marks, runs, "x"), ""), without)).otherwise(lines)


def judge_quality(docs: DataFrame, least_words: int = 10, most_repeated: float = 0.2, most_lost: float = 0.5) -> DataFrame:
    """Clean each text line by line, and say which documents are worth keeping.

    Adds to documents with a ``text``: ``cleaned``, the text without failing lines; ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in 5-word windows that the text has twice or more;
    ``base_failed``, too few words or too many repeated; and ``kept``, false for those and
    for texts that lose more than ``most_lost`` of their characters to cleaning.

    Input columns of these names are replaced. A null or empty text has no words and isn't
    kept. Each row is judged alone, repeated ones too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    all_lines = F.split(text, "\n", -1)
    lines = F.filter(all_lines, lambda x: x.rlike(WORD))
    n_words, repeats = F.col("_words").n, F.col("_words").repeats
    docs = docs.withColumn("_words", _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeats"))))
    again = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
    furnished = _let(F.lower(text), lambda t: reduce(or_, [F.contains(t, F.lit(part)) for part in BOILERPLATE_PARTS]))
    judged = lambda f: F.filter(_let(all_lines, _outside_menus), lambda x: ~x.rlike(WORD) | good_line(x, f))
    good = F.array_join(_let(furnished, judged), "\n")
    solid = F.length(F.regexp_replace(text, SPACE, "")).cast("long")
    failed = (n_words < least_words) | (repeats > most_repeated * n_words)
    docs = docs.withColumns({
        "cleaned": good, "n_words": n_words, "word_chars": solid, "n_symbols": _count(text, SYMBOL),
        "n_dup_lines": again, "n_repeat_words": repeats, "base_failed": failed,
    })
    left = F.length(F.regexp_replace("cleaned", SPACE, ""))
    return docs.withColumn("kept", ~F.col("base_failed") & (left >= (1 - most_lost) * F.col("word_chars"))).drop("_words")
