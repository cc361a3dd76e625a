"""Main text of pages made up for the tests."""

import random
from itertools import combinations

import pytest
from martforge.llm import pages

STORY = "<h1>Head</h1><p>The story is told here at some length.</p>"
TEXT = ["Head", "The story is told here at some length."]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{}</article></div><div class=sidebar><article>Read on</article></div>",
        "<main class='with-sidebar'>{}<aside>Beside</aside></main>",
        "<article class='post category-social'>{}<div id=comments><article class=comment>Me too</article></div></article>",
        "<form><nav>Menu</nav><article>{}</article><select><option>One</select></form>",
    ],
)
def test_an_article_is_never_hidden(page):
    assert pages.page_lines(page.format(STORY)) == (TEXT, True)


def test_articles_beside_the_text_are_not_the_text():
    page = f"<div>{STORY}</div><aside><article>Another story</article></aside>"
    assert pages.page_lines(page) == (TEXT, False)


def test_shared_lines_match_brute_force(monkeypatch):
    draw = random.Random(1)
    for bits in (1 << 26, 12):
        monkeypatch.setattr(pages, "TABLE_BITS", bits)
        for _ in range(150):
            left, right = ([draw.choice("abcd") for _ in range(draw.randrange(9))] for _ in range(2))
            found = pages.shared_lines(left, right)
            common = lambda picked, rest: all(x in rest for x in picked)
            fits = lambda places: common([left[i] for i in places], iter(right))
            longest = max(n for n in range(len(left) + 1) if any(fits(p) for p in combinations(range(len(left)), n)))
            assert fits(sorted(found)) and len(found) == longest


def test_pages_without_an_article_are_compared_however_they_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(pages, "BLOCK_PAGES", 5)
    draw = random.Random(2)
    story = lambda: [" ".join(f"w{draw.randrange(900)}" for _ in range(12)) for _ in range(5)]
    rows, wanted = [], {}
    for i in range(60):
        own = story()
        # Two versions of the page stand side by side; one line was changed.
        for version in range(2):
            own = [*own[:-1], f"Version {version} of page {i}"]
            lines = ["All our news", "Today and tomorrow", *own, "All rights reserved"]
            rows.append((2 * i + version, f"https://a.org/news/{i:03}?v={version}", "".join(f"<div>{x}</div>" for x in lines)))
            wanted[2 * i + version] = "\n".join(own)
    rows += [(500, "https://b.org/", "<p>Only page</p>"), (501, None, None), (502, None, "<p>No address</p>")]
    wanted |= {500: "Only page", 501: "", 502: "No address"}
    for tasks in (1, 7):
        frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(tasks)
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        try:
            found = {r["page_id"]: r["text"] for r in pages.extract_text(frame).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
        assert found == wanted


def test_a_teaser_on_every_page_is_deleted_and_articles_stay_whole(spark):
    draw = random.Random(3)
    rows, wanted = [], {}
    for i in range(30):
        # The middle line recurs by chance; it is part of the story all the same.
        own = [" ".join(f"w{draw.randrange(900)}" for _ in range(12)), "To be continued.", f"The end of story {i}"]
        story, teaser = ("<article>" + "".join(f"<p>{x}</p>" for x in lines) + "</article>" for lines in (own, ["Our best story", "Read it now"]))
        rows.append((i, f"https://a.org/{i:03}", story + teaser))
        wanted[i] = "\n".join(own)
    # Pages of another host, which hold nothing but what they share.
    rows += [(40 + i, f"https://b.org/{i}", f"<article>Gone</article><p>{'moved ' * 9}{i}</p>") for i in range(2)]
    wanted |= {40: "Gone", 41: "Gone"}
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == wanted
