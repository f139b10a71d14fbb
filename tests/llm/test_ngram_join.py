import random

import pytest

from skein.llm import ngram_join
from skein.llm.ngram_join import ngram_set, one_of_each_group, similar_groups

SCHEMA = "doc_id long, text string, node long, key string"


def _ngrams(text):
    for c in "\t\n\v\f\r":
        text = (text or "").replace(c, " ")
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """Components by comparing all pairs."""
    sets = [(i, _ngrams(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if i == j or a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets)


def _made_up(seed, n):
    """Texts that copy, edit and share passages of each other."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "Zz", "zz"]
    texts = []
    for _ in range(n):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 8, 30, 60]))
        if texts and rng.random() < 0.7:
            words = rng.choice(texts[-40:]).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            words = words + rng.choices(vocabulary, k=rng.choice([0, 0, 2]))
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [256, 5])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = _made_up(block, 400)
    got = similar_groups(spark.createDataFrame([(i, t, 5, "clash") for i, t in rows], SCHEMA)).collect()
    assert sorted(map(tuple, got)) == _expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(50_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A\tb"), (6, "a b c"), (7, long), (8, long + " y"), (9, "q"),
            (9, "a b c"), (4, "a b")]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows] + [(None, "a b", None, None)], SCHEMA)
    got = [tuple(r) for r in similar_groups(df).collect()]
    assert sorted(r for r in got if r[0]) == _expected(rows) and (None, 1, None) in got
    kept = one_of_each_group(df)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7] and kept.columns == df.columns
    assert similar_groups(df.limit(0)).count() == 0 == one_of_each_group(df.limit(0)).count()


def test_words_decide_over_blanks_and_case():
    assert (ngram_set(" One two\n\nthree ") == ngram_set("one two three")).all()
    assert len(ngram_set("a b c d e a b c d e")) == 5 and not len(ngram_set(" \t"))
    assert len(set(ngram_set("É")) & set(ngram_set("é"))) == 0
