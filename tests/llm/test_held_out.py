"""The learned document jobs on small tables made up for the tests: what they may
learn from, and cases that need every word or two words together."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from martforge.llm import jobs, language, toxicity
from martforge.llm.textarrays import blocks


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def write_tables(spark, folder, rows):
    """``rows``: doc_id, text, lang, quality, toxic."""
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("job", "column", "folds", "held", "other"),
    [(jobs.quality_job, 3, 5, 0, lambda x: 1 - x), (jobs.toxicity_job, 4, 4, 2, lambda x: 1 - x), (jobs.language_job, 2, 3, 1, lambda _: "de")],
)
def test_held_out_labels_change_no_score(spark, tmp_path, job, column, folds, held, other):
    draw = random.Random(1)
    rows = []
    for i in range(300):
        bad, french = i % 3 == 0, i % 2 == 0
        text = [draw.choice(["le", "chat", "noir", "dort"] if french else ["the", "black", "cat", "sleeps"]) for _ in range(30)] + ["vermin ###"] * bad
        rows.append((i, " ".join(text), "fr" if french else "en", int(not bad), int(bad)))
    changed = [(*r[:column], other(r[column]), *r[column + 1 :]) if remainder(r[0], folds) == held else r for r in rows]
    assert changed != rows
    first, second = (sorted(job(spark, write_tables(spark, tmp_path / name, x)).collect()) for name, x in (("a", rows), ("b", changed)))
    assert first == second
    assert {r["doc_id"] for r in first if r["held_out"]} == {i for i in range(300) if remainder(i, folds) == held}
    assert len({r["score"] for r in first}) > 1


def test_a_word_that_matters_only_beside_others_is_learned():
    """An insult is toxic beside a group's name only, a threat only without it, so
    the name alone says nothing."""
    draw = random.Random(3)
    texts, labels = [], []
    for _ in range(4000):
        insult, group, threat = draw.random() < 0.3, draw.random() < 0.5, draw.random() < 0.3
        texts.append(" ".join([f"w{draw.randrange(300)}" for _ in range(20)] + ["vermin"] * insult + ["villagers"] * group + ["beware"] * threat))
        labels.append(float((insult and group) or (threat and not group)))
    terms = [(row + b.first, found) for b in blocks(pa.array(texts[:3000])) for row, found in [toxicity.terms(b)]]
    model = toxicity.fit_machine(*(np.concatenate(x) for x in zip(*terms, strict=True)), np.array(labels[:3000]))
    scores = np.concatenate([model.score(b) for b in blocks(pa.array(texts[3000:]))])
    assert ((scores > 0.5) == (np.array(labels[3000:]) > 0)).mean() > 0.97


def test_language_is_learned_from_texts_of_eight_words():
    draw = random.Random(4)
    speak = lambda ends: " ".join(draw.choice("bdfgklmn") + draw.choice("aeio") + draw.choice([*ends, "ta"]) for _ in range(draw.choice([8, 9])))
    texts = [speak(("sch", "tz") if i % 2 else ("elle", "oux")) for i in range(320)]
    field = language.fit_field(texts[:160], ["yx"[i % 2] for i in range(160)])
    chances, bounds = field.word_chances(next(blocks(pa.array(texts[160:]))))
    found = [field.names[chances[a:b].sum(0).argmax()] for a, b in zip(bounds, bounds[1:], strict=False)]
    assert np.mean([name == "yx"[i % 2] for i, name in enumerate(found)]) > 0.97
