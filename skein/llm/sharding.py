"""Splitting documents into shards by extendible hashing.

A directory is indexed by the first bits of a document's hash.  It starts as one
bucket, and only a bucket above the byte limit is split on another bit, so shards
stay large where they can and each fits the limit.  A document's shard depends on
its ``doc_id`` and the sizes of its bucket, not on the order of the input.

The directory is built from byte sums per hash prefix.  Rows with one ``doc_id``
share their whole hash; if together they exceed the limit, they go to numbered
overflow pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.corpus import stored, written

#: Most bytes of text in a shard.
SHARD_BYTES = 64 << 20
#: Bits of the hash, and how many of them one pass over the sizes looks at.
HASH_BITS, BITS_PER_PASS = 60, 12


def _prefix(bits: Column) -> Column:
    """The first ``bits`` bits of the hash, as a number."""
    return F.call_function("shiftright", F.col("_hash"), (F.lit(HASH_BITS) - bits).cast("int"))


def _buckets(sizes: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each prefix of ``depth`` + BITS_PER_PASS bits, the shallowest bucket that fits.

    ``bits`` is null where no bucket down to that depth fits.
    """
    deepest = min(depth + BITS_PER_PASS, HASH_BITS)
    leaves = sizes.groupBy(_prefix(F.lit(deepest)).alias("leaf")).agg(F.sum("n_bytes").alias("_bytes"))
    levels = leaves.select("leaf", "_bytes", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("_depth"))
    shallow = F.call_function("shiftright", F.col("leaf"), (F.lit(deepest) - F.col("_depth")).cast("int"))
    levels = levels.withColumn("_bucket", shallow)
    fitting = (levels.groupBy("_depth", "_bucket").agg(F.sum("_bytes").alias("_sum"))
               .where(F.col("_sum") <= limit))
    return (levels.join(fitting, ["_depth", "_bucket"], "left")
            .groupBy("leaf").agg(F.min(F.when(F.col("_sum").isNotNull(), F.col("_depth"))).alias("bits")))


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Assigns each row of ``docs`` to a shard of at most ``limit`` bytes of text.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, shard, depth``.
    ``shard`` is the hash prefix in binary behind a ``b``, for overflow pages with a
    size and page number behind it; ``depth`` is its number of bits.  A null text has
    no bytes.  A single text above the limit is a shard of its own.
    """
    key = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    open_rows = written(docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), key.alias("_hash")),
        "document-sizes")
    placed = []
    for depth in range(0, HASH_BITS, BITS_PER_PASS):
        deepest = depth + BITS_PER_PASS
        found = written(open_rows.withColumn("leaf", _prefix(F.lit(deepest)))
                        .join(_buckets(open_rows, depth, limit), "leaf").drop("leaf"), "shard-buckets")
        bits = F.lpad(F.bin(_prefix(F.col("bits"))), F.col("bits"), F.lit("0"))
        placed.append(found.where("bits is not null").select(
            "doc_id", "n_bytes", F.concat(F.lit("b"), bits).alias("shard"), F.col("bits").alias("depth")))
        open_rows = found.where("bits is null").select("doc_id", "n_bytes", "_hash")
        if open_rows.isEmpty():
            break
    else:
        placed.append(_overflow_pages(open_rows, limit))
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result


def _overflow_pages(rows: DataFrame, limit: int) -> DataFrame:
    """Numbered pages for rows that no hash bit tells apart.

    Rows of one ``doc_id`` and size are interchangeable here, so they travel as a
    count and are written out page by page.
    """
    per_page = F.greatest(F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))), F.lit(1))
    counted = rows.groupBy("doc_id", "_hash", "n_bytes").agg(F.count("*").alias("_copies")).withColumn("_fit", per_page)
    pages = counted.withColumn("_page", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_copies") / F.col("_fit")) - 1)))
    held = F.least("_fit", F.col("_copies") - F.col("_page") * F.col("_fit"))
    name = F.concat_ws("-", F.concat(F.lit("b"), F.lpad(F.bin("_hash"), HASH_BITS, "0")), "n_bytes", "_page")
    return (pages.select("doc_id", "n_bytes", name.alias("shard"), F.lit(HASH_BITS).alias("depth"), held.alias("_held"))
            .repartition("shard").withColumn("_row", F.explode(F.sequence(F.lit(1), "_held"))).drop("_row", "_held"))


def stored_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every stored document."""
    return shard_documents(stored(spark, data_dir, "documents"))
