from collections import Counter

from skein.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string"


def _shards(spark, rows, limit):
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), limit).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in got) == Counter((i, len((t or "").encode())) for i, t, _ in rows)
    return got


def test_shards_fit_and_only_large_buckets_split(spark):
    rows = [(i, "é" * (i % 50), "clash") for i in range(3000)] + [(3001, None, None), (None, "ab", None)]
    got = _shards(spark, rows, 2_000)
    size = Counter()
    for r in got:
        size[r.shard] += r.n_bytes
        assert len(r.shard) == r.depth + 1
    assert max(size.values()) <= 2_000
    for shard in size:  # a bucket was split only because it and its sibling did not fit together
        assert sum(n for other, n in size.items() if other.startswith(shard[:-1])) > 2_000
    # prefixes cover the directory without overlap
    assert sum(2.0 ** -(len(s) - 1) for s in size) == 1


def test_one_bucket_is_enough(spark):
    assert {r.shard for r in _shards(spark, [(1, "a", ""), (2, "b", "")], 100)} == {"b"}


def test_rows_of_one_key_and_texts_above_the_limit(spark):
    rows = [(7, "x" * 10, "")] * 100 + [(7, "y" * 3, "")] * 5 + [(8, "z" * 99, "")]
    size = Counter()
    for r in _shards(spark, rows, 50):
        size[r.shard] += r.n_bytes
    assert sorted(size.values()) == [15] + [50] * 20 + [99]


def test_no_documents(spark):
    assert _shards(spark, [], 10) == []
