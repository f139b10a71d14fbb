import random
from collections import Counter

import numpy as np
import pytest

from skein.llm import passages
from skein.llm.passages import LENGTH, repeated_starts, without_repeated_passages

SCHEMA = "doc_id long, text string, spans int, key string"


def _expected(rows):
    """By counting every string of LENGTH bytes."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[k:k + LENGTH] for _, t in texts for k in range(len(t) - LENGTH + 1))
    result = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - LENGTH + 1):
            if counts[t[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        result.append((i, len(t), list(zip(edges[::2], edges[1::2])), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return sorted(result, key=str)


def _made_up(seed, n):
    """Texts that share passages, some just under and just over the length that counts."""
    rng = random.Random(seed)
    letters = "abcdefgh é日"
    texts = []
    for _ in range(n):
        text = "".join(rng.choices(letters, k=rng.choice([0, 10, 150, 600])))
        for _ in range(rng.randrange(4)):
            other = rng.choice(texts) if texts else text
            at = rng.randrange(len(other) + 1)
            text += other[at:at + rng.choice([90, 170, 199, 200, 201, 400])] + "".join(rng.choices(letters, k=rng.randrange(9)))
        texts.append(text)
    return list(enumerate(texts))


def _rows(df):
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in df.collect()), key=str)


@pytest.mark.parametrize("pieces,chunk", [(passages.PIECES, passages.CHUNK), (2, 1000)])
def test_removes_what_counting_all_strings_finds(spark, monkeypatch, pieces, chunk):
    for name, value in (("PIECES", pieces), ("CHUNK", chunk), ("BLOCK", 20 * chunk)):
        monkeypatch.setattr(passages, name, value)
    rows = _made_up(pieces, 120)
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(6)
    assert _rows(without_repeated_passages(df)) == _expected(rows)


def test_odd_rows(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdef ", k=300_000))
    rows = [(1, None), (2, ""), (3, "x" * 199), (4, "y" * 200), (5, "z" * 201), (6, "ab" * 300), (7, long), (7, long[5:]),
            (8, "same " * 60), (8, "same " * 60), (9, "\0" * 250), (None, "no id " + long[:300]), (None, None)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert _rows(without_repeated_passages(df)) == _expected(rows)
    assert without_repeated_passages(df.limit(0)).count() == 0


def test_copies_count_as_repeats():
    text = bytes(range(256))
    assert not repeated_starts([text], np.array([1]))[0][:57].any()
    assert repeated_starts([text], np.array([2]))[0][:57].all()
