import random

from skein.llm.toxicity import fitted, toxicity_scores

# made-up words; texts with one of the first kind are labelled toxic
BAD, GOOD = ["grumbo", "grumbix", "zlatty"], [f"word{c}{d}" for c in "abcdefgh" for d in "ijklmnop"]
SCHEMA = "doc_id long, text string, score string"


def _texts(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = rng.choices(GOOD, k=rng.randrange(5, 60)), i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def _network(spark, rows):
    docs = spark.createDataFrame([(i, t, "") for i, t, _ in rows], SCHEMA)
    return fitted(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))


def test_unseen_texts_are_told_apart(spark):
    network, rows = _network(spark, _texts(1, 400)), _texts(2, 200)
    got = toxicity_scores(spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA), network).collect()
    right = sum((r.score >= 0.5) == rows[r.doc_id][2] for r in got)
    assert len(got) == 200 and right >= 190


def test_odd_rows(spark):
    network = _network(spark, _texts(1, 400) + [(1000, None, 0), (1001, "", None)])
    long = "worda " * 120_000
    rows = [(1, None), (2, ""), (3, "123 !"), (4, long), (5, long + "grumbo " + long), (5, "grumbo"), (None, "grumbo")]
    docs = spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA)
    scores = [r.score for r in toxicity_scores(docs, network).collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    assert scores[3] < 0.5 <= min(scores[4:])
    assert toxicity_scores(docs.limit(0), network).count() == 0
    assert toxicity_scores(docs, _network(spark, [(1, "no labels of both kinds", 1)])).count() == 7
