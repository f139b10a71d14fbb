"""Resampling documents towards a target distribution.

Every word of a text counts in a hashed bucket.  A bucket's gain is the logarithm of how
much more frequent it is in the target texts than in the documents, and a document's
weight is the mean gain over its words.  Seeded Gumbel noise turns the weights into
scores of which the highest are a weighted draw without replacement.

The draw sorts by a distributed radix sort, least significant digit first: each pass
counts the rows of every digit in every block of positions, turns the counts into offsets
over all blocks, and so knows each row's next position without comparing rows.  After the
last digit of the composite key (score, then ``doc_id``) a position is a rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.corpus import stored, written

#: Features are runs of 1 to this many words, counted in this many buckets.
LONGEST, BUCKETS = 1, 10_000
#: Fewest words of a document that can be drawn, and how many percent of those are.
LEAST_WORDS, PERCENT = 20, 10
#: Starts the hashed text that a document's noise comes from.
SEED = "2024"
#: Bits of a digit, and positions of a block whose rows are ranked together.
DIGIT_BITS, BLOCK = 14, 1 << 18

#: A-Z in lower case, and a blank for every ASCII character that is no letter or digit.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_buckets(text: bytes | None, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each of its features."""
    words = (text or b"").translate(_FOLDED).split(b" ")
    features = words = [w for w in words if w]
    for width in range(2, longest + 1):
        features = features + [b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)]
    return len(words), np.fromiter(map(crc32, features), np.int64, len(features)) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int = LONGEST) -> np.ndarray:
    """How many features of all ``text`` fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                total += np.bincount(word_buckets(text.as_py(), longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():  # a row for each bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each text, rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                n_words, buckets = word_buckets(text.as_py(), longest)
                rows.append((n_words, len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _digits(column: str, low: int, high: int) -> list[Column]:
    """The digits of a column between ``low`` and ``high``, the lowest first.

    Leading bits that all values share give no digit.
    """
    if high - low < 1 << 62:
        value, differing = F.col(column) - F.lit(low), high - low
    else:  # too far apart for a difference; with the first bit turned, bits order like values
        value, differing = F.col(column).bitwiseXOR(F.lit(-1 << 63)), (1 << 64) - 1
    return [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            for shift in range(0, differing.bit_length(), DIGIT_BITS)]


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable counting sort: ``_at`` becomes the position of each row after ``digit``."""
    rows = rows.withColumns({"_digit": digit, "_block": F.expr(f"_at div {BLOCK}")})
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    lower = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))  # a row for each value of a digit at most
              .select("_digit", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_start")))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .join(F.broadcast(starts), "_digit").select("_digit", "_block", (F.col("_start") + F.col("_before")).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at"))
    return (rows.withColumn("_place", place).join(offsets, ["_digit", "_block"])
            .withColumn("_at", F.col("_offset") + F.col("_place") - 1).drop("_digit", "_block", "_place", "_offset"))


def radix_ranked(rows: DataFrame, key: list[tuple[str, bool]]) -> DataFrame:
    """Adds ``rank``, from 1, in the order of ``key``: pairs of a bigint column and whether it falls.

    Rows with equal keys get neighbouring ranks.  Key columns must not hold nulls.
    """
    ends = rows.agg(*[f(name).alias(f"{f.__name__}_{i}") for i, (name, _) in enumerate(key) for f in (F.min, F.max)]).first()
    sorted_rows = written(rows.withColumn("_at", F.monotonically_increasing_id()), "unsorted")
    for i, (name, falling) in reversed(list(enumerate(key))):
        low, high = ends[f"min_{i}"], ends[f"max_{i}"]
        for digit in _digits(name, low, high) if low is not None else []:
            digit = F.lit((1 << DIGIT_BITS) - 1) - digit if falling else digit
            sorted_rows = written(_counting_pass(sorted_rows, digit), "radix-pass")
    if all(ends[f"min_{i}"] == ends[f"max_{i}"] for i in range(len(key))):  # no digit gave positions yet
        sorted_rows = _counting_pass(sorted_rows, F.lit(0).cast("bigint"))
    return sorted_rows.withColumn("rank", F.col("_at") + 1).drop("_at")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              seed: str = SEED, longest: int = LONGEST) -> DataFrame:
    """Draws ``percent`` of the documents so that their words resemble those of ``target``.

    Returns one row per row of ``docs``: ``doc_id, n_features, weight, score, rank``.
    ``rank`` counts the drawn documents from the highest score, ties to the smaller
    ``doc_id``; it is null for all others.  Documents with fewer than ``least_words`` words
    are never drawn and do not count.  Null and empty texts have no words and weight 0.
    Rows without ``doc_id`` have no score and are never drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = written(weighted(docs, gains, longest).withColumn("score", F.col("weight") + noise), "weights")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    ranked = radix_ranked(scored.where(able).select(*columns), [("score", True), ("doc_id", False)])
    quota = percent * scored.where(able).count() // 100
    return (ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
            .unionByName(scored.where(~able).select(*columns, F.lit(None).cast("bigint").alias("rank"))))


def stored_target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the stored documents, those most like the benchmark texts first."""
    return resampled(stored(spark, data_dir, "documents"), stored(spark, data_dir, "benchmark"))
