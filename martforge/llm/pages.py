"""Main text of web pages.

A page's visible text is read as lines, one for each block of markup; menus,
headers, footers, side bars, notices, adverts, forms and reader comments are left
out where the markup names them.

What a site repeats without naming it is found by comparing pages: each page is
aligned with the nearest ones in the order of URL paths on its host, by the longest
common subsequence of their lines.  Shared lines belong to the layout and are deleted.
Pages that share most of their text are versions of one page, not pages of one
layout, so they are passed over for the next nearest.

Articles that the markup declares check the result: short lines recur by chance, so
an article with any line of its own is kept whole, and only articles that are shared
from end to end, such as a teaser on every page, are deleted.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stored

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: How many places away a page may stand to be compared, and from what share of common text two pages are versions of one.
NEAR, SAME_PAGE = 3, 0.6
#: Pages compared in one go, besides the nearest ones before and after.
BLOCK_PAGES = 256
#: Most bits of a table of common lines; longer pages are divided.
TABLE_BITS = 1 << 26

_UNREAD = frozenset("script style textarea title noscript iframe template svg object math".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BESIDE = frozenset("nav footer aside form button select dialog menu head".split())
_MAIN = frozenset(["article", "main"])
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Words in class, id and role values that name parts beside the main text.
_SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "popup promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)


def _names_side(attributes: str) -> bool:
    return any(word in _SIDE_WORDS for found in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower()))


def page_parts(page: str) -> tuple[list[str], list[int]]:
    """The text lines of a page in order, and the part of the page that each stands in:
    0 outside of articles, else the number of its article, negative if that stands in an
    element that is named as a part beside the main text, or has such a name itself.
    Character references are decoded and white space is one space."""
    lines: list[str] = []
    parts: list[int] = []
    text: list[str] = []
    # Open elements: name, whether their text is left out, and where their lines go.
    open_: list[tuple[str, bool, int]] = []
    hidden, part, articles = False, 0, 0

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append(line)
            parts.append(part)

    at = 0
    while found := _TOKEN.search(page, at):
        if not hidden:
            text.append(page[at : found.start()])
        at = found.end()
        if found[2] is None:
            continue
        name = found[2].lower()
        if name in _BLOCKS:
            end_line()
        elif name == "br":
            text.append(" ")
        if found[1]:
            if any(name == x[0] for x in open_):
                while open_.pop()[0] != name:
                    pass
                hidden, part = open_[-1][1:] if open_ else (False, 0)
        elif name in _UNREAD:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _EMPTY and not found[3].endswith("/"):
            side = name in _BESIDE or (name == "header" and not part) or (name not in ("html", "body", "main") and _names_side(found[3]))
            if name in _MAIN and not part:
                articles += 1
                hidden, part = False, -articles if hidden or side else articles
            else:
                hidden = hidden or side
            open_.append((name, hidden, part))
    if not hidden:
        text.append(page[at:])
    end_line()
    return lines, parts


def main_places(sizes: list[int], parts: list[int], shared: set[int]) -> tuple[list[int], bool]:
    """Places of the main text among the lines of a page, and whether it is a declared
    article.  ``sizes`` are the lengths of the lines, ``parts`` where they stand (see
    ``page_parts``), and the lines at the places ``shared`` belong to the site's layout.

    An article beside the main text is the page's own if there is no other and the
    longest such one is longer than the rest: layouts name whole pages after a side bar
    or a form.
    """
    own = {part for i, part in enumerate(parts) if i not in shared}
    articles = {part for part in parts if part > 0}
    if articles:
        kept = articles & own or articles
        return [i for i, part in enumerate(parts) if part in kept], True
    length = dict.fromkeys([0, *parts], 0)
    for size, part in zip(sizes, parts):
        length[part] += size
    longest = max((part for part in length if part in own and part), key=length.get, default=0)
    if length[longest] > length[0]:
        return [i for i, part in enumerate(parts) if part == longest], True
    return [i for i, part in enumerate(parts) if not part and i not in shared], False


def page_lines(page: str) -> tuple[list[str], bool]:
    """The main text of a page that can't be compared with others, and whether it is a
    declared article."""
    lines, parts = page_parts(page)
    places, declared = main_places([len(line) for line in lines], parts, set())
    return [lines[i] for i in places], declared


def _rows(lines: list, others: list) -> Iterator[int]:
    """For each beginning of ``lines``, a number whose bit j is 0 where line j of
    ``others`` makes their longest common subsequence longer."""
    where: dict[object, list[int]] = {}
    for j, line in enumerate(others):
        where.setdefault(line, []).append(j)

    @lru_cache(maxsize=64)
    def places(line: object) -> int:
        bits = np.zeros(len(others), np.uint8)
        bits[where[line]] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    everything = (1 << len(others)) - 1
    row = everything
    yield row
    for line in lines:
        if line in where:
            same = row & places(line)
            row = ((row + same) | (row - same)) & everything
        yield row


def _lengths(lines: list, others: list) -> np.ndarray:
    """Length of the longest common subsequence with each beginning of ``others``."""
    *_, row = _rows(lines, others)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(others) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(bits[: len(others)] == 0))


def shared_lines(lines: list, others: list) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``.  Where
    the table for it would be large, both are divided at a point it leads through."""
    if len(lines) > 1 and len(lines) * len(others) > TABLE_BITS:
        half = len(lines) // 2
        cut = int((_lengths(lines[:half], others) + _lengths(lines[half:][::-1], others[::-1])[::-1]).argmax())
        return shared_lines(lines[:half], others[:cut]) | {half + i for i in shared_lines(lines[half:], others[cut:])}
    rows = list(_rows(lines, others))
    length = lambda i, j: j - (rows[i] & ((1 << j) - 1)).bit_count()
    found, i, j = set(), len(lines), len(others)
    while i and j:
        if length(i - 1, j) == length(i, j):
            i -= 1
        elif length(i, j - 1) == length(i, j):
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def layout_lines(lines: list[tuple[int, int]], before: list[list[tuple[int, int]]], after: list[list[tuple[int, int]]]) -> set[int]:
    """Places in ``lines`` of those shared with the nearest page on either side that
    isn't a version of the same page.  Both sides are given nearest first, and lines as
    their digests and lengths."""
    size = lambda page: sum(length for _, length in page)
    shared: set[int] = set()
    for side in (before, after):
        for other in side:
            found = shared_lines(lines, other)
            if size(lines[i] for i in found) < SAME_PAGE * max(size(lines), size(other)):
                shared |= found
                break
    return shared


def _compared(pages: DataFrame) -> DataFrame:
    """``key, own``: places of the main text of each page that shares lines with the
    layout of its host (``key, host, path, lines, sizes, parts``, with digests as lines).

    Pages are numbered in the order of host and path over all tasks, and blocks of them
    compared together with the nearest pages on either side, so the result doesn't
    depend on how they are dealt out, and a host of any size is spread over tasks.
    Pages without a line stand behind the others of their host, never between them."""
    order = ["host", F.size("lines") == 0, "path", "key"]
    sorted_ = pages.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number of a row in its task stands in the lower 33 bits.
    numbered = stored(sorted_.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    # One row a task.
    sizes = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    place = F.col("start") + F.col("row")
    block = lambda at: F.floor(at / BLOCK_PAGES)
    dealt = numbered.join(F.broadcast(starts), "part").select(
        "key", "host", "lines", "sizes", "parts", place.alias("place"), F.explode(F.sequence(block(place - NEAR), block(place + NEAR))).alias("block")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(near: list[dict | None]) -> dict | None:
            page = near[NEAR]
            if not page or page["place"] // BLOCK_PAGES != page["block"]:
                return None
            lines = lambda x: list(zip(x["lines"], x["sizes"]))
            known = lambda side: [lines(x) for x in side if x and (x["block"], x["host"]) == (page["block"], page["host"])]
            shared = layout_lines(lines(page), known(near[:NEAR][::-1]), known(near[NEAR + 1 :]))
            return {"key": page["key"], "own": main_places(page["sizes"], page["parts"], shared)[0]} if shared else None

        schema = pa.schema([("key", pa.string()), ("own", pa.list_(pa.int32()))])
        near: deque[dict | None] = deque([None] * (2 * NEAR + 1), 2 * NEAR + 1)
        parts = (batch.slice(at, 64) for batch in batches for at in range(0, batch.num_rows, 64))
        for rows in chain((part.to_pylist() for part in parts), [[None] * NEAR]):
            done = []
            for row in rows:
                near.append(row)
                done.append(finished(list(near)))
            yield pa.RecordBatch.from_pylist([d for d in done if d], schema)

    together = dealt.repartition("block").sortWithinPartitions("block", "place")
    return together.mapInArrow(compare, "key string, own array<int>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url,
    html``).

    Lines are joined by line feeds.  A NULL or empty page, and one without a
    line that is its own, has an empty text.  Pages without a URL count as pages of
    one host.

    Pages are compared by digests of their lines, so their texts stay where they are
    read; rows alike in all columns are compared as one page.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    url = F.col("url").cast("string")
    page = F.col("html").cast("string")
    address = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://", "")
    host = F.lower(F.regexp_extract(address, r"^[^/?#]*", 0))
    path = F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    key = F.md5(F.concat_ws("\n", *[F.coalesce(x.cast("string"), F.lit("")) for x in (F.col("page_id"), url, page)]))

    def parsed(batch: pa.RecordBatch, html_at: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[list[str], list[int]]]]]:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield part, [page_parts(page or "") for page in part.column(html_at).to_pylist()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = lambda line: int.from_bytes(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        for batch in batches:
            for part, found in parsed(batch, 3):
                columns = [
                    pa.array([[short(line) for line in lines] for lines, _ in found], pa.list_(pa.int64())),
                    pa.array([[len(line) for line in lines] for lines, _ in found], pa.list_(pa.int32())),
                    pa.array([parts for _, parts in found], pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns], ["key", "host", "path", "lines", "sizes", "parts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in parsed(batch, 3):
                lines = pa.array([lines for lines, _ in found], pa.list_(pa.string()))
                alone = [main_places([len(line) for line in lines], parts, set())[0] for lines, parts in found]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], lines, pa.array(alone, pa.list_(pa.int32()))], ["page_id", "url", "key", "lines", "alone"])

    addressed = pages.select(key.alias("key"), host.alias("host"), path.alias("path"), page.alias("html"))
    digests = addressed.mapInArrow(digest, "key string, host string, path string, lines array<long>, sizes array<int>, parts array<int>")
    # Saved, so that their size is known when they are joined with the texts.
    compared = stored(_compared(stored(digests.dropDuplicates(["key"]))))
    texts = pages.select("page_id", url.alias("url"), key.alias("key"), page.alias("html")).mapInArrow(
        read, f"page_id {kind}, url string, key string, lines array<string>, alone array<int>"
    )
    own = F.transform(F.coalesce("own", "alone"), lambda i: F.get("lines", i))
    found = texts.join(compared, "key", "left").select("page_id", "url", F.array_join(own, "\n").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
