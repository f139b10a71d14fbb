import hashlib
import math
import random
import re
import zlib

import pytest

from skein.llm import resampling
from skein.llm.resampling import radix_ranked, resampled

DOCS = "doc_id long, text string, weight string, rank int"


def _buckets(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def _expected(docs, target):
    """The draw by a plain sort."""
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for b in _buckets(text):
                counts[b] += 1
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = _buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) // 10], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_draw_is_that_of_a_plain_sort(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["É", "é", "THE", "The", "a_b", "日本"]
    docs = [(i * 7 - 900, " ".join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 40, 90])))) for i in range(500)]
    docs += [(10_000, None), (10_001, ""), (10_002, "x " * 100_000)]
    target = [" ".join(rng.choices(words[:40], k=30)) for _ in range(20)] + [None, ""]
    got = resampled(spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCS).repartition(7),
                    spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == _expected(docs, target)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(None, text, None, None)] + [(5, text, None, None)] * 10, DOCS)
    rows = resampled(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0] * 10 + [1]
    assert [r.score for r in rows if r.doc_id is None] == [None]
    assert resampled(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("values", [[5], [3, 3, 3], list(range(300, -300, -1)), [-2**63, 2**63 - 1, 0, -1, 1, 7 << 40]])
def test_radix_ranks_are_sorted_positions(spark, monkeypatch, values):
    monkeypatch.setattr(resampling, "BLOCK", 64)
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(values)], "v long, w long").repartition(5)
    got = sorted((r["rank"], -r.w, r.v) for r in radix_ranked(df, [("w", True), ("v", False)]).collect())
    assert [g[0] for g in got] == list(range(1, len(values) + 1))
    assert [g[1:] for g in got] == sorted((-(i % 3), v) for i, v in enumerate(values))
