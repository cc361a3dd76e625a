"""Personal identifiers in texts, also where they are disguised.

Plain addresses and numbers are found as they stand.  Then a chain of transducers
undoes disguises: letters and digits of other alphabets that look like ASCII ones,
hidden characters, digits written as words, and "at" and "dot" in place of signs.
Each transducer notes which part of its input every changed part came from, so what
is found in the plain form is mapped back to exact places in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]\.[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
# Patterns that begin with one character of a set are searched for fast.
_DIGITS = re.compile(r"[0-9][0-9]*+(?:[ -][0-9]+)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """``name@host.domain``, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def ips(text: str) -> Iterator[Span]:
    """Four numbers up to 255 with dots between."""
    for found in _IP.finditer(text) if _DOTTED.search(text) else ():
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
            yield found.span()


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    """13 to 19 digits with the check digit of payment cards; single spaces or hyphens may part them."""
    for found in _DIGITS.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                yield found.span()


def phones(text: str) -> Iterator[Span]:
    """9 to 15 digits after a plus sign."""
    for found in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield found.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {"email": emails, "ip": ips, "card": cards, "phone": phones}


@dataclass
class Rewritten:
    """A text in which some pieces were replaced, with the places of each before and after."""

    text: str
    after: list[Span] = field(default_factory=list)
    before: list[Span] = field(default_factory=list)

    def source(self, start: int, end: int) -> Span:
        """Where the characters from ``start`` to ``end`` came from; a replaced piece counts whole."""
        return self._back(start)[0], self._back(end - 1)[1]

    def _back(self, place: int) -> Span:
        piece = bisect_right(self.after, (place, len(self.text) + 1)) - 1
        if piece < 0:
            return place, place + 1
        if place < self.after[piece][1]:
            return self.before[piece]
        moved = self.before[piece][1] + place - self.after[piece][1]
        return moved, moved + 1


Pieces = list[tuple[int, int, str]]


def rewrite(text: str, pattern: re.Pattern, pieces: Callable[[re.Match], Pieces]) -> Rewritten:
    """Replace the ``pieces`` (start, end, new text) that each match gives, in order.
    What an earlier piece has replaced is left out of later ones."""
    out, result, copied, size = [], Rewritten(text), 0, 0
    for found in pattern.finditer(text):
        for start, end, new in pieces(found):
            start = max(start, copied)
            out += [text[copied:start], new]
            size += start - copied
            result.after.append((size, size + len(new)))
            result.before.append((start, end))
            size += len(new)
            copied = end
    if out:
        result.text = "".join([*out, text[copied:]])
    return result


# Letters of Cyrillic and Greek that look like the ASCII letters below them.
_ALIKE = "АВЕЅІЈКМНОРСТХУаеѕіјорсухԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
_ASCII = "ABESIJKMHOPCTXYaesijopcyxdqwhABEZHIKMNOPTYXo"
# Dashes, full stops and spaces of other kinds.
_SIGNS = {
    "-": "\u2010\u2011\u2012\u2013\u2014\u2015\u2212",
    ".": "\u2024\u3002\uff61",
    " ": "\u00a0\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000",
}


def _plain_characters() -> dict[int, str]:
    """The look-alikes above, digits of all scripts, and the wide, circled and
    ornamental forms that Unicode itself equates with one ASCII character."""
    table = {}
    for code in range(0x100, 0x20000):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if unicodedata.decimal(char, None) is not None:
            table[code] = str(unicodedata.decimal(char))
        elif len(plain) == 1 and "!" <= plain <= "~":
            table[code] = plain
    table |= {ord(char): plain for plain, chars in _SIGNS.items() for char in chars}
    return table | dict(zip(map(ord, _ALIKE), _ASCII, strict=True))


_PLAIN = _plain_characters()
_PLAIN_CHARACTERS = frozenset(map(chr, _PLAIN))
_HIDDEN = re.compile("[\\xad\\u180e\\u200b-\\u200f\\u2060-\\u2064\\ufe00-\\ufe0f\\ufeff]+")

# Digits as words, from 0 to 9, in English, Spanish, French and German.
_DIGIT_WORDS = (
    ("zero", "oh", "cero", "zéro", "null"),
    ("one", "uno", "un", "eins"),
    ("two", "dos", "deux", "zwei", "zwo"),
    ("three", "tres", "trois", "drei"),
    ("four", "cuatro", "quatre", "vier"),
    ("five", "cinco", "cinq", "fünf"),
    ("six", "seis", "sechs"),
    ("seven", "siete", "sept", "sieben"),
    ("eight", "ocho", "huit", "acht"),
    ("nine", "nueve", "neuf", "neun"),
)
_DIGIT_OF = {word: str(digit) for digit, words in enumerate(_DIGIT_WORDS) for word in words}
_DOT_WORDS = ("dot", "punto", "punkt", "point")
_DOT = "|".join(_DOT_WORDS)
_DIGIT_WORD = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
# At least three digit words in a row, with "dot" or a full stop between them where the number has one.
_SPOKEN = re.compile(
    rf"(?:\bplus\s+|\+\s*)?\b{_DIGIT_WORD}\b(?:(?:[\s,-]{{1,3}}(?:{_DOT})|\s?\.)?[\s,-]{{0,3}}\b{_DIGIT_WORD}\b){{2,}}", re.I
)
_SPOKEN_PART = re.compile(rf"plus\s+|\+\s*|\b{_DIGIT_WORD}\b|{_DOT}|\.", re.I)
_WORD_CODES = dict.fromkeys(_DIGIT_OF, 1) | dict.fromkeys(_DOT_WORDS, 2)
_SPOKEN_CODES = re.compile(rb"\x01\x02?\x01\x02?\x01")
# Digits with letters among them that look like 0 and 1.
_MIXED = re.compile(r"(?<![^\W_])(?=[OoIl]*+[0-9])(?=[0-9]*+[OoIl])[0-9OoIl]{2,}+(?![^\W_])")
_MIXED_HINTS = re.compile("[0-9][OoIl]"), re.compile("[OoIl][0-9]")
_MIXED_DIGITS = str.maketrans("OoIl", "0011")

_LABEL = "[A-Za-z0-9-]+"
_BARE_AT = re.compile(
    rf"\s(at|arroba)\s+(?={_LABEL}(?P<rest>(?:(?:\.|\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|\s+(?:{_DOT})\s+){_LABEL})+)(?![\w@-]))", re.I
)
_MARKED = re.compile(rf"[\[({{<]\s*(?:(?P<at>at|arroba|@)|{_DOT}|\.)\s*[\])}}>]\s*", re.I)
_BARE_DOT = re.compile(rf"\s(?:{_DOT})\s+(?=[A-Za-z0-9])", re.I)
_SPACED_AT = re.compile(r"@\s+(?=[A-Za-z0-9-]+\.[A-Za-z])")


def _speaks_digits(text: str) -> bool:
    for sign in "-,.()+":
        text = text.replace(sign, " ")
    return bool(_SPOKEN_CODES.search(bytes(map(_WORD_CODES.get, text.lower().split(), repeat(0)))))


def _spoken(found: re.Match) -> Pieces:
    """The digits of a spoken number, each in the place of its word, without the space between."""
    pieces: Pieces = []
    for part in _SPOKEN_PART.finditer(found.string, found.start(), found.end()):
        word = part[0].lower().strip()
        new = "+" if word in ("plus", "+") else _DIGIT_OF.get(word, ".")
        if pieces and pieces[-1][1] < part.start():
            pieces.append((pieces[-1][1], part.start(), ""))
        pieces.append((part.start(), part.end(), new))
    return pieces


def _sign(found: re.Match, new: str) -> Pieces:
    """``new`` in place of a match and the space before it, if a name or number stands there."""
    start = found.start()
    while start and found.string[start - 1].isspace():
        start -= 1
    return [(start, found.end(), new)] if start and found.string[start - 1] in _LOCAL else []


def _bare_at(found: re.Match) -> Pieces:
    """A bare "at" is a sign only before a host whose dots are hidden as well, or after
    a name that no plain word could be.  "At this point in time" has no host."""
    text, end = found.string, found.start()
    start = end
    while start and text[start - 1] in _LOCAL:
        start -= 1
    rest = found["rest"].lower()
    spoken = found[1].lower() == "arroba" or "dot" in rest or any(sign in rest for sign in "[({<")
    hidden = spoken and not all(c in _LOCAL for c in rest)
    odd_name = any(c in "0123456789._" for c in text[start : end - 1]) or text[start:end][-1:].isdigit()
    return _sign(found, "@") if hidden or odd_name and rest.rpartition(".")[2].isalpha() and all(c in _LOCAL for c in rest) else []


# What each transducer looks for, a fast test of whether a text can have it, and what it writes.  Each reads what those before it wrote.
TRANSDUCERS: tuple[tuple[re.Pattern, Callable[[str], object], Callable[[re.Match], Pieces]], ...] = (
    (_HIDDEN, lambda text: not text.isascii() and _HIDDEN.search(text), lambda found: [(*found.span(), "")]),
    (_SPOKEN, _speaks_digits, _spoken),
    (_MIXED, lambda text: any(hint.search(text) for hint in _MIXED_HINTS), lambda found: [(*found.span(), found[0].translate(_MIXED_DIGITS))]),
    (_BARE_AT, lambda text: True, _bare_at),
    (_MARKED, lambda text: any(sign in text for sign in "[({<"), lambda found: _sign(found, "@" if found["at"] else ".")),
    (_BARE_DOT, lambda text: any(word in text.lower() for word in _DOT_WORDS), lambda found: _sign(found, ".")),
    (_SPACED_AT, lambda text: "@" in text, lambda found: _sign(found, "@")),
)


def undisguised(text: str) -> tuple[str, list[Rewritten]]:
    """The plain form of ``text`` and the steps that lead back from it, the last first."""
    plain = text
    if not text.isascii() and not _PLAIN_CHARACTERS.isdisjoint(text):
        # One character for one, so that places stay.
        plain = text.translate(_PLAIN)
    steps: list[Rewritten] = []
    for pattern, possible, pieces in TRANSDUCERS:
        if possible(plain):
            step = rewrite(plain, pattern, pieces)
            if step.after:
                steps.insert(0, step)
                plain = step.text
    return plain, steps


def identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """``kind, start, end, disguised`` of all identifiers in ``text``, by kind and place.

    Plain ones are always among them.  Disguised ones are added where no plain one of
    their kind lies; a disguised address must end in a domain of letters."""
    found = {kind: list(find(text)) for kind, find in FINDERS.items()}
    rows = [(kind, *span, False) for kind in KINDS for span in found[kind]]
    plain, steps = undisguised(text)
    if plain != text:
        for kind, find in FINDERS.items():
            taken = sorted(found[kind])
            for first, last in find(plain):
                start, end = first, last
                for step in steps:
                    start, end = step.source(start, end)
                if text[start:end] == plain[first:last] or kind == "email" and not plain[:last].rpartition(".")[2].isalpha():
                    continue
                after = bisect_right(taken, (start, end))
                if (after and taken[after - 1][1] > start) or (after < len(taken) and taken[after][0] < end):
                    continue
                rows.append((kind, start, end, True))
        rows.sort(key=lambda row: (KINDS.index(row[0]), row[1]))
    return rows


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` lists e-mail and IP addresses, card and phone numbers by kind and
    place, counted in characters, with the end excluded; ``disguised`` marks those
    that only the plain form of the text shows.  NULL and empty texts have an empty
    list.  Rows that repeat an id are searched each.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, spans = [0], []
            for text in batch.column(1):
                spans += identifiers(text.as_py() or "")
                bounds.append(len(spans))
            columns = [pa.array([s[i] for s in spans], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32(), pa.bool_()))]
            rows = pa.StructArray.from_arrays(columns, ["kind", "start", "end", "disguised"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(work, f"doc_id {kind}, spans {SPANS_TYPE}")
