"""Quality rules: documents whose statistics lie far outside those of their kind.

Texts of one language from one source look alike in word length, punctuation,
capitals and repetition.  For each such group the centre and the covariance of
these statistics are estimated by the minimum covariance determinant: from the
three quarters of the documents that lie closest together, so that junk does not
shift the estimate.  A document at a large Mahalanobis distance is rejected.

Everything is column expressions and grouped aggregates.  A group enters each
step as partial sums, so its size does not matter, and only the statistics, not
the texts, are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.corpus import stored, words_of, written
from skein.sources.messages import evaluate_once

#: The statistics of a text that the outlier rule compares, each with the least
#: standard deviation it is given.  Most texts repeat nothing, and some groups hold
#: near-identical texts; without a least deviation any other text would stand out.
FEATURES = {"word_length": 0.03, "marks": 0.03, "capitals": 0.05, "repeats": 0.15}
#: Share of a group that the estimates rest on.
CORE_SHARE = 0.75
#: Steps from one core to a closer one; the core hardly moves after the third.
STEPS = 3
#: Groups with fewer documents are estimated with all of their language, and
#: languages with fewer with all documents.
SMALLEST_GROUP = 200
#: Squared distance from which a document is rejected.  Statistics of short
#: texts scatter more than normal ones, which this margin allows for.
REJECT_FROM = 60.0
#: Median of the squared distance of normally distributed vectors of four values.
MEDIAN_DISTANCE = 3.3567
#: A text with fewer words, or with a larger share of repeated words in percent,
#: fails whatever its group looks like.
LEAST_WORDS, MOST_REPEATED = 50, 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and statistics of every whole text, one row for each row of ``docs``.

    Returns ``doc_id, lang, source``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and the
    FEATURES.  A null text counts as empty; a null language or source is a value
    of its own.  Words in a window of three that the text holds twice or more
    count as repeated, the first time included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(pattern_of_others: str) -> Column:
        return F.length(F.regexp_replace(text, pattern_of_others, "")).cast("long")

    parsed = evaluate_once(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"[\p{L}\p{N}\s]+").alias("n_marks"),
        count(r"\P{Lu}+").alias("n_capitals")))
    sized = evaluate_once(parsed.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.ceil(F.log2(F.size("words") + F.lit(1))).cast("int").alias("bits")))
    # A window's hash gives up its low bits for the window's position.  Sorted,
    # equal windows are neighbours that still know where in the text they stand.
    windows = evaluate_once(sized.select(
        "*", F.expr("""sort_array(if(n_words < 3, cast(array() as array<bigint>),
            transform(sequence(0, cast(n_words as int) - 3), i -> shiftleft(shiftright(
                xxhash64(words[i], words[i + 1], words[i + 2]), bits), bits) + i)))""").alias("windows")).drop("words"))
    twice = evaluate_once(windows.select("*", F.expr("""filter(windows, (w, i) ->
            shiftright(w, bits) = shiftright(coalesce(get(windows, i - 1), ~w), bits)
            or shiftright(w, bits) = shiftright(coalesce(get(windows, i + 1), ~w), bits))""").alias("again"))
        .drop("windows"))
    start = "cast(w & (shiftleft(1L, bits) - 1) as int)"
    counted = twice.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_marks", "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""cast(size(array_distinct(flatten(transform(again,
            w -> array({start}, {start} + 1, {start} + 2))))) as bigint)""").alias("n_repeat_words"))
    n = F.greatest("n_words", F.lit(1))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < LEAST_WORDS)
         | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).alias("base_failed"),
        F.log1p(F.col("word_chars") / n).alias("word_length"), F.sqrt(F.col("n_marks") / n).alias("marks"),
        F.sqrt(F.col("n_capitals") / n).alias("capitals"), F.sqrt(F.col("n_repeat_words") / n).alias("repeats"))


def _peer_groups(stats: DataFrame) -> DataFrame:
    """The group ``peers`` that the documents of each ``lang, source`` are compared with.

    ``groups`` are all that these documents belong to: source, language and everything.
    """
    sizes = stats.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("_n"))
    languages = sizes.groupBy("lang").agg(F.sum("_n").alias("_of_lang"))
    own = F.struct(F.lit(2).alias("level"), "lang", "source")
    language = F.struct(F.lit(1).alias("level"), "lang", F.lit("").alias("source"))
    everything = F.struct(F.lit(0).alias("level"), F.lit("").alias("lang"), F.lit("").alias("source"))
    return sizes.join(languages, "lang").select(
        "lang", "source", F.array(own, language, everything).alias("groups"),
        F.when(F.col("_n") >= SMALLEST_GROUP, own).when(F.col("_of_lang") >= SMALLEST_GROUP, language)
        .otherwise(everything).alias("peers"))


def _middle(value: Column | str) -> Column:
    """The median, to one in 10,000 ranks: its state stays small in a group of any size."""
    return F.percentile_approx(value, 0.5)


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``: the squared Mahalanobis distance from the centre of ``peers``.

    The covariance comes as a lower triangular factor, so forward substitution
    gives the whitened vector ``z*`` one value after the other.
    """
    found = rows.join(estimates, "peers", "left")
    for j, name in enumerate(FEATURES):
        known = sum((F.col(f"l{j}{k}") * F.col(f"z{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"z{j}", (F.col(name) - F.col(f"m{j}") - known) / F.col(f"l{j}{j}"))
    return found.select(*rows.columns, sum((F.col(f"z{j}") ** 2 for j in range(len(FEATURES))), F.lit(0.0)).alias("distance"))


def _estimates(core: DataFrame) -> DataFrame:
    """Centre ``m*`` and Cholesky factor ``l*`` of the covariance per ``peers``."""
    names, size = list(FEATURES), range(len(FEATURES))
    table = core.groupBy("peers").agg(
        *[F.avg(name).alias(f"m{j}") for j, name in enumerate(FEATURES)],
        *[F.covar_pop(names[j], names[k]).alias(f"c{j}{k}") for j in size for k in range(j + 1)])
    for j in size:
        for k in range(j + 1):
            rest = F.col(f"c{j}{k}") - sum((F.col(f"l{j}{i}") * F.col(f"l{k}{i}") for i in range(k)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + FEATURES[names[j]] ** 2) if j == k else rest / F.col(f"l{k}{k}")
            table = table.withColumn(f"l{j}{k}", value)
    return table.drop(*[f"c{j}{k}" for j in size for k in range(j + 1)])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Every document with its counts and whether it is kept.

    Returns one row for each row of ``docs``: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance``.  Texts
    that fail the base rules are never kept and take no part in the estimates;
    empty texts are among them.  ``distance`` is null for them.
    """
    stats = written(text_statistics(docs), "text-statistics")
    named = written(_peer_groups(stats), "peer-groups")
    # a document counts in each of its groups that any document is compared with
    members = named.select("lang", "source", F.explode("groups").alias("peers")).join(
        named.select("peers").distinct(), "peers", "left_semi")
    sound = written(stats.where(~F.col("base_failed")).join(members, ["lang", "source"]).select("peers", *FEATURES),
                    "sound-statistics")
    stats = stats.join(named.drop("groups"), ["lang", "source"], "left")
    middles = sound.groupBy("peers").agg(*[_middle(name).alias(f"m{j}") for j, name in enumerate(FEATURES)])
    # the first core: closest to the medians, each statistic on its own scale
    near = sound.join(middles, "peers")
    scales = near.groupBy("peers").agg(
        *[(_middle(F.abs(F.col(name) - F.col(f"m{j}"))) * 1.4826 + least).alias(f"l{j}{j}")
          for j, (name, least) in enumerate(FEATURES.items())])
    estimates = middles.join(scales, "peers").select(
        "*", *[F.lit(0.0).alias(f"l{j}{k}") for j in range(len(FEATURES)) for k in range(j)])
    for _ in range(STEPS):
        measured = _with_distance(sound, estimates)
        limits = measured.groupBy("peers").agg(F.percentile_approx("distance", CORE_SHARE).alias("_limit"))
        core = measured.join(limits, "peers").where(F.col("distance") <= F.col("_limit"))
        estimates = written(_estimates(core), "core-estimates")
    # scaled so that the median distance is that of a normal sample
    scale = _with_distance(sound, estimates).groupBy("peers").agg(
        (F.greatest(_middle("distance"), F.lit(MEDIAN_DISTANCE)) / MEDIAN_DISTANCE).alias("_scale"))
    judged = _with_distance(stats, estimates.join(scale, "peers").drop("_scale")).join(scale, "peers", "left")
    distance = F.when(~F.col("base_failed"), F.col("distance") / F.col("_scale"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(distance < REJECT_FROM, F.lit(True))).alias("kept"),
        distance.alias("distance"))


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every stored document."""
    return quality_verdicts(stored(spark, data_dir, "documents"))


def sound_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document the quality rules keep.

    Where several rows share a ``doc_id``, one rejected row takes them all out.
    """
    rejected = quality_verdicts(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
