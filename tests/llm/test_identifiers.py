"""Personal identifiers, all made up for the tests, plain and disguised."""

import random
import re

import pytest
from martforge.llm.identifiers import find_identifiers, identifiers

DISGUISED = [
    ("email", "write to [jane (at) example (dot) org] now"),
    ("email", "ask [j.doe at mail dot example dot com]."),
    ("email", "ask [user99 at example.com] or come"),
    ("email", "[max arroba correo punto es]"),
    ("email", "[jоhn@exаmple.com] has Cyrillic letters"),
    ("email", "é [ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ]"),
    ("email", "[jo​hn@exam​ple.com]"),
    ("ip", "host [one two seven dot zero dot zero dot one] is up"),
    ("ip", "[192[.]168[.]1[.]7]"),
    ("card", "[four one one one one one one one one one one one one one one one]"),
    ("card", "[4111–1111–1111–1111]"),
    ("card", "[4I11 1111 1l11 1111]"),
    ("phone", "call [plus four nine three zero one two three four five six seven], please"),
    ("phone", "[+44 2O 7946 O958]"),
]
CLEAN = [
    "At this point in time look at example.com.",
    "The dot product at a point of the curve: one, two, three.",
    "Meet us at noon. Two or three of one hundred and five people came (at last).",
    "Version 1.2.3 of 2024 Oct, 10 or 11 l of water; 300.1.2.3",
]


@pytest.mark.parametrize(("kind", "marked"), DISGUISED)
def test_disguised_identifiers_keep_their_places(kind, marked):
    start, end = marked.index("["), marked.rindex("]") - 1
    text = marked[:start] + marked[start + 1 : end + 1] + marked[end + 2 :]
    assert identifiers(text) == [(kind, start, end, True)]
    shifted = "漢字 " + text + " and a@b.cd"
    assert (kind, start + 3, end + 3, True) in identifiers(shifted)
    assert ("email", len(shifted) - 6, len(shifted), False) in identifiers(shifted)


@pytest.mark.parametrize("text", [*CLEAN, "", " ", "@", "+", "at", "(dot)"])
def test_clean_texts_have_none(text):
    assert identifiers(text) == []


def by_pattern(text):
    """Plain identifiers by one pattern for each kind."""

    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    rows = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    rows += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            rows.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return rows + [("phone", *m.span()) for m in phones if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_plain_identifiers_match_patterns():
    draw = random.Random(3)
    for _ in range(20000):
        text = "".join(draw.choices(draw.choice(["a1 .-@+()%0", "0123456789012345678. -+"]), k=draw.randrange(70)))
        assert [row[:3] for row in identifiers(text) if not row[3]] == by_pattern(text)


def test_every_row_has_its_spans(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.cd " * 2000, "x"), (3, "1.2.3.4", "x"), (None, "jane (at) b.cd", "x")]
    found = find_identifiers(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert [(r.doc_id, len(r.spans)) for r in found] == [(1, 0), (2, 0), (3, 2000), (3, 1), (None, 1)]
    assert tuple(found[4].spans[0]) == ("email", 0, 14, True)
    assert find_identifiers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
