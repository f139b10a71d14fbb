"""Word counts and word-stream jobs over lines of text.

Words come from ``skein.functions.tokens``: split on every single blank,
leading and inner empty words kept, trailing ones dropped.  Counting is a hash
aggregate with map-side partial counts, so a very frequent word costs one
partial row per task rather than a hot partition; running counts use the
bucketed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.tokens import explode_words, split_words
from skein.operators.scan import Agg, column_bounds, running
from skein.operators.sessions import sessionize
from skein.operators.topn import top_n_per_key
from skein.sinks.upsert import upsert_image
from skein.sources.messages import explode_comma_words
from skein.sources.tables import read_table, text_lines, topic


def words(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns of its line, ``pos`` and ``word``."""
    return explode_words(text_lines(spark, data_dir), keep=keep)


#: 2**31: positions within a line are below it, so (seq, pos) packs exactly.
POSITION_BASE = 2 ** 31


def pack_position(seq: str, pos: str):
    """(seq, pos) as one exact decimal that orders like the pair, so a min or max
    over it runs as a hash aggregate (a struct would need a sort-based one)."""
    return F.col(seq).cast("decimal(38,0)") * F.lit(POSITION_BASE) + F.col(pos).cast("decimal(38,0)")


def unpack_position(packed: str):
    """``seq`` and ``pos`` columns back from ``pack_position``."""
    seq = F.floor(F.col(packed) / F.lit(POSITION_BASE))
    return [seq.cast("bigint").alias("seq"), (F.col(packed) - seq * F.lit(POSITION_BASE)).cast("int").alias("pos")]


def read_text_dir(spark: SparkSession, path: str) -> DataFrame:
    """Every file of a directory as lines (column ``line``)."""
    return spark.read.text(path, wholetext=False).withColumnRenamed("value", "line")


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Final count per word over a DataFrame of lines."""
    w = explode_words(lines, line=line, keep=())
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("ct"))


def wordcount_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each word over all lines."""
    return count_words(text_lines(spark, data_dir).select("line"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, 1) per word of every line, with the line's seq and the word's position."""
    return words(spark, data_dir).select("seq", "pos", "word", F.lit(1).alias("one"))


def stopword_wordcount(spark: SparkSession, data_dir: str, stop_word: str = "hello") -> DataFrame:
    """Word count after dropping the stop word (exact, case-sensitive match)."""
    w = words(spark, data_dir, keep=())
    return w.where(F.col("word") != F.lit(stop_word)).groupBy("word").agg(F.count(F.lit(1)).alias("ct"))


def word_bounds(lines: DataFrame, line: str = "line") -> tuple[int, int, int]:
    """(min seq, max seq, number of words) of a line table, without exploding it."""
    row = lines.agg(F.min("seq"), F.max("seq"), F.sum(F.coalesce(F.size(split_words(line)), F.lit(0)))).first()
    return row[0], row[1], int(row[2] or 0)


def rolling_word_counts(w: DataFrame, bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """seq, pos, word, ct = occurrences of the word up to (seq, pos)."""
    out = running(w.select("seq", "pos", "word"), ["word"], ["seq", "pos"], [Agg("ct", "count", F.lit(1))],
                  bounds=bounds)
    return out.select("seq", "pos", "word", "ct")


def wordcount_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word, one output row per occurrence."""
    lines = text_lines(spark, data_dir)
    return rolling_word_counts(explode_words(lines), word_bounds(lines))


def resumable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word as the restartable stream produces it.

    The streaming job (``skein.streaming.wordcount``) keeps the counts in
    checkpointed state and continues after a restart; its output equals this
    uninterrupted batch result for any stop point."""
    lines = text_lines(spark, data_dir)
    return rolling_word_counts(explode_words(lines), word_bounds(lines))


def first_seen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word with the (seq, pos) of its first occurrence."""
    w = words(spark, data_dir)
    first = w.groupBy("word").agg(F.min(pack_position("seq", "pos")).alias("first"))
    return first.select("word", *unpack_position("first"))


def persistent_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the line stream never stored in the persistent seen set, each with
    the first seq holding it.  The streaming job stores them back under its batch
    id (``skein.streaming.distinct``)."""
    w = words(spark, data_dir, keep=("seq",))
    first = w.groupBy("word").agg(F.min("seq").alias("first_seq"))
    seen = read_table(spark, data_dir, "seen_words").select("word")
    return first.join(seen, "word", "left_anti")


def wordcount_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index after upserting the count of every comma-separated word of the
    word-lines topic; documents of other words keep their stored count."""
    counts = explode_comma_words(topic(spark, data_dir, "word-lines")).groupBy("word").agg(
        F.count(F.lit(1)).alias("ct"))
    index = read_table(spark, data_dir, "word_index")
    return upsert_image(index, counts, ["word"])


def tumble_proctime_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count per 10 s tumbling window of processing time."""
    w = words(spark, data_dir, keep=("pt",))
    g = w.groupBy("word", F.window("pt", "10 seconds").alias("w")).agg(F.count(F.lit(1)).alias("ct"))
    return g.select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct")


def slide_proctime_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over 15 s of processing time, every 5 s."""
    w = words(spark, data_dir, keep=("pt",))
    g = w.groupBy("word", F.window("pt", "15 seconds", "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("ct"))
    return g.select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct")


def session_proctime_wordcount(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Word count per processing-time session (a gap of more than 5 s starts a new one)."""
    lines = text_lines(spark, data_dir).select("line", F.unix_micros("pt").alias("t"))
    count, ranges = column_bounds(lines, "t")
    w = explode_words(lines, keep=("t",))
    per_time = w.groupBy("word", "t").agg(F.count(F.lit(1)).alias("c"))
    gap = gap_seconds * 1_000_000
    s = sessionize(per_time, ["word"], "t", gap, weight="c", bounds=(*ranges["t"], count))
    return s.select("word", F.timestamp_micros("start").alias("window_start"),
                    F.timestamp_micros(F.col("last") + F.lit(gap)).alias("window_end"), "ct")


def top_words_per_minute(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each minute of processing time; ties go to
    the word first in code-point order."""
    w = words(spark, data_dir, keep=("pt",))
    counts = w.groupBy(F.window("pt", "60 seconds").alias("w"), "word").agg(F.count(F.lit(1)).alias("ct"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "ct")
    top = top_n_per_key(counts, ["window_start", "window_end"], [F.col("ct").desc(), F.col("word")], n,
                        salt=F.pmod(F.xxhash64("word"), F.lit(16)))
    return top.select("window_start", "window_end", "rank", "word", "ct")


# Reference SQL (DuckDB) for the jobs above.  WORDS_SQL states the tokenizing
# rule once; the others build on it.

WORDS_SQL = """
WITH l AS (SELECT seq, pt, line, regexp_replace(line, ' +$', '') AS s FROM text_lines),
t AS (
  SELECT seq, pt, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS ws
  FROM l)
SELECT seq, pt, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM t
"""

WORDCOUNT_FILES_SQL = "WITH w AS (" + WORDS_SQL + ") SELECT word, count(*) AS ct FROM w GROUP BY word"

LINE_TOKENS_SQL = "WITH w AS (" + WORDS_SQL + ") SELECT seq, pos, word, 1 AS one FROM w"

STOPWORD_WORDCOUNT_SQL = ("WITH w AS (" + WORDS_SQL + ") SELECT word, count(*) AS ct FROM w "
                          "WHERE word <> 'hello' GROUP BY word")

WORDCOUNT_ROLLING_SQL = ("WITH w AS (" + WORDS_SQL + ") SELECT seq, pos, word, "
                         "count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING "
                         "AND CURRENT ROW) AS ct FROM w")

RESUMABLE_WORD_COUNT_SQL = WORDCOUNT_ROLLING_SQL

FIRST_SEEN_WORDS_SQL = ("WITH w AS (" + WORDS_SQL + ") SELECT word, arg_min(seq, (seq, pos)) AS seq, "
                        "arg_min(pos, (seq, pos)) AS pos FROM w GROUP BY word")

PERSISTENT_DISTINCT_WORDS_SQL = ("WITH w AS (" + WORDS_SQL + ") SELECT word, min(seq) AS first_seq FROM w "
                                 "WHERE word NOT IN (SELECT word FROM seen_words) GROUP BY word")

WORDCOUNT_INDEX_UPSERT_SQL = """
WITH l AS (SELECT value, regexp_replace(value, ',+$', '') AS s FROM messages WHERE topic = 'word-lines'),
t AS (SELECT CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS ws
      FROM l WHERE value IS NOT NULL),
c AS (SELECT word, count(*) AS ct FROM (SELECT unnest(ws) AS word FROM t) GROUP BY word)
SELECT word, ct FROM word_index WHERE word NOT IN (SELECT word FROM c)
UNION ALL
SELECT word, ct FROM c
"""

TUMBLE_PROCTIME_WORDCOUNT_SQL = ("WITH w AS (" + WORDS_SQL + ") SELECT word, "
                                 "to_timestamp(epoch_us(pt) // 10000000 * 10) AS window_start, "
                                 "to_timestamp(epoch_us(pt) // 10000000 * 10 + 10) AS window_end, count(*) AS ct "
                                 "FROM w GROUP BY ALL")

SLIDE_PROCTIME_WORDCOUNT_SQL = ("WITH w AS (" + WORDS_SQL + "), "
                                "x AS (SELECT word, unnest(range(epoch_us(pt) // 5000000 * 5 - 10, "
                                "epoch_us(pt) // 5000000 * 5 + 1, 5)) AS s FROM w) "
                                "SELECT word, to_timestamp(s) AS window_start, to_timestamp(s + 15) AS window_end, "
                                "count(*) AS ct FROM x GROUP BY word, s")

SESSION_PROCTIME_WORDCOUNT_SQL = ("WITH w AS (" + WORDS_SQL + "), "
                                  "g AS (SELECT word, epoch_us(pt) AS t, CASE WHEN epoch_us(pt) - lag(epoch_us(pt)) "
                                  "OVER (PARTITION BY word ORDER BY pt) <= 5000000 THEN 0 ELSE 1 END AS new FROM w), "
                                  "n AS (SELECT word, t, sum(new) OVER (PARTITION BY word ORDER BY t, new DESC ROWS "
                                  "BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g) "
                                  "SELECT word, make_timestamptz(min(t)) AS window_start, "
                                  "make_timestamptz(max(t) + 5000000) AS window_end, count(*) AS ct "
                                  "FROM n GROUP BY word, sn")

TOP_WORDS_PER_MINUTE_SQL = ("WITH w AS (" + WORDS_SQL + "), "
                            "c AS (SELECT epoch_us(pt) // 60000000 * 60 AS s, word, count(*) AS ct FROM w GROUP BY ALL), "
                            "r AS (SELECT s, word, ct, CAST(row_number() OVER (PARTITION BY s ORDER BY ct DESC, word) "
                            "AS INTEGER) AS rank FROM c) "
                            "SELECT to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end, rank, word, ct "
                            "FROM r WHERE rank <= 3")


def rich_setup_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling word count whose tokenizer is a row function with per-task setup
    and teardown (``skein.functions.rich``): one row per word occurrence with its
    running count."""
    from skein.functions.rich import SplitLine, apply_row_function
    lines = text_lines(spark, data_dir)
    w = apply_row_function(lines, SplitLine, "seq long, pos int, word string", ["seq", "line"])
    return rolling_word_counts(w, word_bounds(lines))


RICH_SETUP_TEARDOWN_SQL = WORDCOUNT_ROLLING_SQL
