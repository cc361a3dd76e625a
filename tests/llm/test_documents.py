"""Document operators on small rows made up for the tests, against brute force,
exact round trips or held-out labels."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from martforge.llm import bpe, decontaminate, language, neardup, pages, passages, quality, shards, simhash, toxicity
from martforge.llm.textarrays import blocks

ODD_TEXTS = [None, "", "  \n\t ", "one", "One", "é", "...", "word " * 3000, "no-space" * 2000, "a b", "a  b\r\n", "漢字 かな"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def documents(spark, texts, extra="lang string"):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def words(draw, count, vocabulary=400):
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def edited(draw, text, edits):
    text = list(text)
    for _ in range(edits):
        text[draw.randrange(len(text))] = f"x{draw.randrange(10**6)}"
    return text


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    draw = random.Random(width)
    base = words(draw, 120)
    texts = [" ".join(edited(draw, base, draw.randrange(1, 14 if width == 2 else 6))) for _ in range(300)]
    texts += [" ".join(words(draw, draw.randrange(1, 30), 12)) for _ in range(150)]
    # A family of one template whose members mostly agree by 50 to 79 %.
    texts += [" ".join(base[:80] + words(draw, draw.randrange(12, 40))) for _ in range(120)]
    texts += [t.upper() for t in texts[:20]] + texts[5:9] + ODD_TEXTS
    draw.shuffle(texts)
    sets = []
    for text in texts:
        found = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        size = min(width, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, left in enumerate(sets):
        for j in range(i):
            both = len(left & sets[j])
            if both and 100 * both >= 80 * len(left | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    rows = neardup.near_duplicates(documents(spark, texts), width=width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))
    }
    assert len(rows) == len(texts)


def test_tokens_equal_the_reference_encoder(spark, ranks):
    draw = random.Random(2)
    alphabet = list("      abcdé'st12.,!\n\t\r\x0b\x1d\x85\xa0　 中😀́²")
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(40))) for _ in range(400)] + ODD_TEXTS
    known = tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.token_digests(documents(spark, texts), ranks).collect():
        text = texts[row["doc_id"]] or ""
        ids = known.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages_are_found_and_cut(spark):
    draw = random.Random(4)
    passage, fuzzy = words(draw, 80, 3000), words(draw, 90, 3000)
    own = [words(draw, 60, 3000) for _ in range(6)]
    texts = [
        " ".join(own[0] + passage), " ".join(passage + own[1]), " ".join(own[2] + edited(draw, fuzzy, 3)),
        " ".join(own[3] + fuzzy + own[4]), " ".join(own[5]), " ".join(passage), *ODD_TEXTS,
    ]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    spans = {r["doc_id"]: r for r in found.collect()}
    assert set(spans) == {1, 3, 5}
    assert (spans[1]["first_word"], spans[1]["end_word"], spans[1]["source_id"]) == (0, 80, 0)
    assert abs(spans[3]["first_word"] - 60) <= 6 and abs(spans[3]["end_word"] - 150) <= 6
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).collect()}
    assert 5 not in left and left[1].split() == own[1] and left[0] == texts[0]
    assert all(left[i] == t for i, t in enumerate(texts) if i > 5)


def test_passages_around_a_text_of_its_own_are_found(spark):
    draw = random.Random(11)
    head, foot = words(draw, 60, 3000), words(draw, 60, 3000)
    gaps = [(words(draw, a, 3000), words(draw, b, 3000)) for a, b in ((40, 40), (70, 45), (45, 100))]
    texts = [" ".join(h + g + f) for k, pair in enumerate(gaps) for g in pair for h, f in [([f"{w}-{k}" for w in head], [f"{w}-{k}" for w in foot])]]
    found = {}
    for r in passages.repeated_passages(documents(spark, texts)).collect():
        found.setdefault(r["doc_id"], []).append((r["first_word"], r["end_word"], r["source_id"], r["source_word"]))
    assert {k: sorted(v) for k, v in found.items()} == {
        2 * k + 1: [(0, 60, 2 * k, 0), (60 + len(b), 120 + len(b), 2 * k, 60 + len(a))] for k, (a, b) in enumerate(gaps)
    }


def test_passages_whose_parts_are_older_are_found(spark):
    draw = random.Random(12)
    one, two, three = (words(draw, 30, 3000) for _ in range(3))
    own = [words(draw, 60, 3000) for _ in range(8)]
    texts = [own[0] + one, two + own[1], own[2] + one + two + own[3], own[4] + one, two[:20] + own[5], own[6] + one + two + own[7]]
    rows = passages.repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    assert [(r["doc_id"], r["first_word"], r["end_word"], r["source_id"], r["source_word"]) for r in rows] == [(5, 60, 120, 2, 60)]


def test_one_word_said_over_and_over_is_a_passage(spark):
    draw = random.Random(13)
    own = [words(draw, 60, 3000) for _ in range(4)]
    texts = [own[0] + ["ha"] * 70, own[1] + ["ha"] * 400 + own[2], ["so", "it", "is"] * 30, own[3] + ["it", "is", "so"] * 60]
    covered = {1: set(), 3: set()}
    for r in passages.repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect():
        covered[r["doc_id"]] |= set(range(r["first_word"], r["end_word"]))
    assert covered == {1: set(range(60, 460)), 3: set(range(60, 240))}


def test_benchmark_items_are_found(spark):
    draw = random.Random(5)
    items = [words(draw, draw.randrange(12, 50), 900) for _ in range(60)]
    texts = [" ".join(words(draw, 300, 900)) for _ in range(40)] + ODD_TEXTS
    for i in range(10):
        texts[i] += " " + " ".join(edited(draw, items[i], i % 2)).upper() + ". " + texts[i + 10]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(10)}
    assert decontaminate.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    draw = random.Random(14)
    items = [[f"i{n}x{k}" for k in range(n)] for n in range(1, 9)] + [words(draw, 20, 900)]
    texts = [" ".join(words(draw, 100, 900) + item + words(draw, 100, 900)) for item in items]
    texts += [" ".join(words(draw, 50, 900) + item[::-1] + words(draw, 50, 900)) for item in items[1:]]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}


def test_benchmark_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    draw = random.Random(15)
    items = [words(draw, draw.randrange(3, 50), 300) for _ in range(60)]
    docs = documents(spark, [" ".join(words(draw, 80, 300) + edited(draw, item, 2)) for item in items])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    search = lambda: {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in decontaminate.contaminated(docs, benchmark).collect()}
    whole = search()
    monkeypatch.setattr(decontaminate, "INDEX_POSTINGS", 500)
    assert len(whole) > 30 and search() == whole


def test_shards_hold_every_sequence_once(spark, ranks):
    texts = [f"text number {i} " * (i % 9) for i in range(300)] + ODD_TEXTS
    docs = documents(spark, texts)
    made = shards.training_shards(docs, ranks, length=32, shard_sequences=16).cache()
    rows = shards.read_sequences(made, ranks, 32).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    ending = max(ranks.values()) + 1
    known = tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert sorted(i for r in rows for i in r["ids"] if i != ending) == sorted(i for t in texts if t for i in known.encode_ordinary(t))
    late = shards.read_sequences(made, ranks, 32, start=21).collect()
    assert sorted(r["slot"] for r in late) == list(range(21, len(rows)))
    for total in (1, 2, 5, 1000):
        assert sorted(shards.permuted(np.arange(total), total, 3)) == list(range(total))


def test_fingerprints_of_edited_texts(spark):
    draw = random.Random(6)
    texts = [" ".join(words(draw, 200)) for _ in range(30)] + ODD_TEXTS
    rows = {r["doc_id"]: r for r in simhash.edit_robustness(documents(spark, texts)).collect()}
    for i in range(len(texts)):
        text, following = texts[i] or "", texts[i - 1] or ""
        third = len(text) // 3
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
        if i < 30 and i:
            assert rows[i]["near_edited"] > rows[i]["near_next"]


def test_close_fingerprints_match_brute_force(spark):
    draw = random.Random(7)
    values = [draw.getrandbits(128) for _ in range(40)]
    values += [v ^ sum(1 << b for b in draw.sample(range(128), draw.randrange(1, 6))) for v in values]
    table = spark.createDataFrame([(f"{v:032X}",) for v in values], "fingerprint string")
    found = {(r["query"], r["match"]) for r in simhash.close_fingerprints(table, table, 3).collect()}
    assert found == {(f"{a:032X}", f"{b:032X}") for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>Menu</nav><div class='cookie-notice'>We<div>use</div>cookies</div>"
        "<article><h1>Head &amp; tail</h1><p>One<b>two</b>\n three<br>four<p>Five&nbsp;six<!-- no --><div id=comments>Me too</div></article><footer>F</footer>"
    )
    plain = "<body><div>Our site</div><p>Story {0}</p><p>Story {0} ends</p><div>All rights</div>"
    rows = [(1, "http://a.org/x", page), (2, None, None), (3, "http://b.org/n/1", plain.format(1)), (4, "http://b.org/n/2", plain.format(2))]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in pages.extract_text(frame).collect()}
    assert found[1] == "Head & tail\nOnetwo three four\nFive six" and found[2] == ""
    assert pages.shared_lines(list("abcxd"), list("zbcd")) == {1, 2, 4}
    assert (found[3], found[4]) == ("Story 1\nStory 1 ends", "Story 2\nStory 2 ends")


def test_factorization_machine_learns_a_pair():
    """Neither word is toxic alone (made up for the test)."""
    draw = random.Random(8)
    texts, labels = [], []
    for _ in range(600):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        texts.append(" ".join(words(draw, 8, 30) + ["vermin"] * insult + ["villagers"] * group))
        labels.append(float(insult and group))
    block = next(blocks(pa.array(texts)))
    row, term = toxicity.terms(block)
    model = toxicity.fit_machine(row, term, np.array(labels))
    scores = model.score(next(blocks(pa.array(["w1 vermin", "w2 villagers", "w3 vermin villagers", "w4"]))))
    assert scores[2] > 0.5 > max(scores[[0, 1, 3]])


def test_learned_scores_on_held_out_rows(spark):
    draw = random.Random(9)
    texts = [" ".join(words(draw, 60)) + ("" if i % 3 else " ### !!" * 20) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = documents(spark, texts + ODD_TEXTS)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts) + len(ODD_TEXTS)
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == len(scores)


def test_language_of_switching_text(spark):
    """Two invented languages that share some words."""
    draw = random.Random(10)
    speak = lambda ends, n: " ".join(draw.choice("bdfgklmn") + draw.choice("aeio") + draw.choice([*ends, "ta"]) for _ in range(n))
    field = language.fit_field([speak(("sch", "tz"), 80) for _ in range(60)] + [speak(("elle", "oux"), 80) for _ in range(60)], ["x"] * 60 + ["y"] * 60)
    mixed = speak(("sch", "tz"), 20) + " " + speak(("elle", "oux"), 20)
    chances, _ = field.word_chances(next(blocks(pa.array([mixed]))))
    assert (chances[:18, 0] > 0.5).all() and (chances[22:, 1] > 0.5).all()
    rows = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(documents(spark, [speak(("sch",), 9), *ODD_TEXTS]), field).collect()}
    assert rows[0] == "x" and rows[1] == rows[2] == rows[3] == rows[7] == "und"
