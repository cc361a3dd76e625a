"""Ranked search on small rows made up for the tests, against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest
from martforge.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def every_score(docs, queries, k):
    counted = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    total = len(counted)
    length = sum(sum(c.values()) for _, c in counted)
    rows = []
    for item, text in queries:
        scores = []
        for doc, counts in counted:
            norm = 10 + 90 * sum(counts.values()) * total // length
            score = 0
            for term in set(terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * norm))
            scores.append((-score, doc))
        rows += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k]) if score < 0]
    return sorted(rows)


@pytest.mark.parametrize("segment", [200, 1 << 19])
def test_ranks_match_scoring_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(ranking, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 3)
    draw = random.Random(segment)
    words = [f"w{i}" for i in range(60)] + ["é", "ÉÉ", "Z9", "漢字"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 40), weights=range(len(words), 0, -1))) for _ in range(250)]
    texts += texts[:30] + [None, "", "...", "w1 " * 4000, "unknown", "W1-w2_w3"]
    docs = [(i * 7 % 1013, text) for i, text in enumerate(texts)]
    queries = [(i, " ".join(draw.sample(words, 6))) for i in range(12)]
    queries += [(20, "w1"), (21, None), (22, "never seen"), (23, "w59 W59 w59!"), (24, ""), (25, "w1 w2 w3 unknown")]
    got = ranking.rank_documents(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, query int, score int").repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int"),
        k=5,
    )
    assert sorted(map(tuple, got.collect())) == every_score(docs, queries, 5)


def test_rounds_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 5} b{i % 3}") for i in range(40)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"a{i} b{i % 3}") for i in range(5)], "item_id long, text string")
    whole = sorted(map(tuple, ranking.rank_documents(docs, queries).collect()))
    monkeypatch.setattr(ranking, "ROUND_TERMS", 8)
    assert sorted(map(tuple, ranking.rank_documents(docs, queries).collect())) == whole


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert ranking.rank_documents(docs, none).count() == 0
    assert ranking.rank_documents(docs.where("false"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
