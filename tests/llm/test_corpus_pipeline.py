"""The corpus pipeline on small tables made up for the test: ids that repeat or are
missing, and columns with the names that its steps use."""

import random

import corpus_pipeline
import pytest

COLUMNS = ["_cuts", "cuts", "_text", "toxicity", "rest", "own", "first", "row", "score", "a.b"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(1)
    words = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    shared, item = words(70), words(30)
    texts = {
        "source": (1, words(100) + " " + shared),
        "repeat": (2, shared + " " + words(90)),
        "other text of id 2": (2, words(200)),
        "near copy without id": (None, None),
        "no id": (None, words(80)),
        "benchmark without id": (None, words(60) + " " + item + " " + words(60)),
        "benchmark": (3, words(60) + " " + item),
        "same id as benchmark": (3, words(90)),
        "toxic": (4, words(40) + " vermin vermin"),
        "empty": (5, ""),
        "null": (6, None),
        "long": (7, words(40_000)),
    }
    texts["near copy without id"] = (None, texts["other text of id 2"][1] + " end")
    rows = [(i, t, "en", "web", len(t or ""), *[name] * len(COLUMNS)) for name, (i, t) in texts.items()]
    rows += [r for r in rows if r[-1] == "same id as benchmark"]
    # Labelled documents from which the meaning of one word can be learned.
    rows += [(100 + i, words(40) + " vermin" * (i % 2), "en", "web", 1, *["learned"] * len(COLUMNS)) for i in range(200)]
    folder = tmp_path_factory.mktemp("tables")
    extra = ", ".join(f"`{c}` string" for c in COLUMNS)
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {extra}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100 + i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts, shared


def test_every_stage_decides_by_row(spark, tables):
    folder, texts, shared = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = [(f.name, f.dataType) for f in docs.schema]
    left = {name: text or "" for name, (_, text) in texts.items()}
    gone = [["toxic"], ["near copy without id"], [], ["benchmark", "benchmark without id"]]
    for number, ((_, stage), names) in enumerate(zip(corpus_pipeline.STAGES, gone, strict=False)):
        docs = stage(spark, docs, folder).cache()
        assert [(f.name, f.dataType) for f in docs.schema] == schema
        for name in names:
            left.pop(name)
        if stage is corpus_pipeline.cut_repeated_passages:
            left["repeat"] = left["repeat"][len(shared) + 1 :]
        found = [r for r in docs.collect() if r["_cuts"] != "learned"]
        assert {r["_cuts"]: (r["text"] or "").strip() for r in found} == left
        assert all(r[c] == r["_cuts"] for r in found for c in COLUMNS)
        # The row that stands twice is one from the second stage on.
        assert len(found) == len(left) + (number == 0)
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == docs.count()


def test_run_applies_all_stages(spark, tables):
    folder = tables[0]
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] or 0 for r in rows if (r["doc_id"] or 0) < 100) == [0, 1, 2, 2, 3, 5, 6, 7]
    assert all((r["n_tokens"] > 0) == (r["doc_id"] not in (5, 6)) for r in rows)
