"""Benchmark questions in documents, also where their numbers and names were changed.

A text becomes a template: numbers, names and units turn into typed placeholders,
punctuation goes.  Capitals tell names, so a second template has all words in lower case
and no names, for copies in other case.  Windows of template words are joined by hash
between documents and benchmark.  Where they meet, the values behind the placeholders are
compared: a question with new parameters has one new value for each old one, while
texts that merely look alike do not.

Documents stream past the windows of the benchmark, and only matching windows are
grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.corpus import stored
from skein.sources.messages import evaluate_once

#: Words of a window, and how many of them must not be placeholders.
WINDOW, LEAST_WORDS = 8, 4
#: Share of a question's windows that makes a document a copy of it.
LEAST_SHARE = 0.5
#: Units of measure that count as exchangeable behind a number.
UNITS = ("%", "mm", "cm", "m", "km", "miles?", "feet", "inches", "g", "kg", "pounds?", "ml", "l", "liters?", "litres?",
         "seconds?", "minutes?", "hours?", "days?", "weeks?", "months?", "years?", "dollars?", "euros?", "cents?",
         "km/h", "mph", "degrees?")

_NUMBER, _NAME, _UNIT = "\u0001n", "\u0001p", "\u0001u"


def _spaced(text: Column) -> Column:
    """The text's words with one blank between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "))


def template(spaced: Column, folded: bool = False) -> Column:
    """The text with placeholders, word for word; blanks stay where they are.

    If ``folded``, case goes and names stay words.
    """
    shown = F.lower(spaced) if folded else F.regexp_replace(spaced, r"\p{Lu}[\p{L}\p{M}'’-]*", _NAME)
    shown = F.regexp_replace(shown, r"\d+(?:[.,:/]\d+)*", _NUMBER)
    shown = F.regexp_replace(shown, rf"(?<={_NUMBER} )(?:{'|'.join(UNITS)})(?=[^\p{{L}}]|$)", _UNIT)
    return F.regexp_replace(shown, rf"[^\p{{L}}\p{{M}}\p{{N}} \u0001]+", "")


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """The hash of each window of each text: ``key, _text_hash, at, folded, window``.

    A window that is the same in both templates comes once, not as ``folded``.
    """
    spaced = evaluate_once(texts.select(key, F.xxhash64("text").alias("_text_hash"), _spaced(F.col("text")).alias("_text")))
    shown = evaluate_once(spaced.select(key, "_text_hash", *[
        F.transform(F.split(template(F.col("_text"), folded), " "), lambda word: F.xxhash64(word)).alias(name)
        for name, folded in (("_named", False), ("_folded", True))]))

    def windows(name: str) -> Column:
        inside = ", ".join(f"{name}[i + {k}]" for k in range(WINDOW))
        return F.expr(f"""if(size({name}) < {WINDOW}, cast(array() as array<bigint>),
                          transform(sequence(0, size({name}) - {WINDOW}), i -> xxhash64({inside})))""")

    both = evaluate_once(shown.select(key, "_text_hash", windows("_named").alias("_named"), windows("_folded").alias("_folded")))
    other = F.zip_with("_folded", "_named", lambda a, b: F.nullif(a, b))
    listed = evaluate_once(both.select(key, "_text_hash", F.size("_named").alias("_n"), F.concat("_named", other).alias("_all")))
    placed = listed.select(key, "_text_hash", "_n", F.posexplode("_all").alias("at", "window"))
    return placed.where("window is not null").select(
        key, "_text_hash", (F.col("at") % F.col("_n")).alias("at"), (F.col("at") >= F.col("_n")).alias("folded"), "window")


def _with_words(texts: DataFrame, key: str, places: DataFrame) -> DataFrame:
    """Adds ``words``, the text's own words in each window, to ``key, _text_hash, at, ...``.

    A text is split once for all of its places.
    """
    listed = places.groupBy(key, "_text_hash").agg(F.collect_list(F.struct(
        *[c for c in places.columns if c not in (key, "_text_hash")])).alias("_places"))
    texts = texts.select(key, F.xxhash64("text").alias("_text_hash"), "text").join(listed, [key, "_text_hash"])
    split = evaluate_once(texts.select(key, "_places", F.split(_spaced(F.col("text")), " ").alias("_words")))
    return split.select(key, F.explode(F.transform("_places", lambda p: F.struct(
        p.alias("p"), F.slice("_words", p["at"] + 1, WINDOW).alias("words")))).alias("_e")).select(key, "_e.p.*", "_e.words")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark questions that documents contain.

    Takes ``doc_id, text`` and ``item_id, text``.  Returns one row for each document and
    question in it: ``doc_id, item_id, share`` of the question's windows
    (of all, or of those that are telling without their names, if that is more), and
    ``n_changed``, how many of its values are different in the document.  Texts with
    fewer words than a window match nothing, and neither do null texts or questions of
    placeholders only.  Rows with one ``doc_id`` or ``item_id`` count as one.
    """
    asked = _with_words(benchmark, "item_id", _windows(benchmark, "item_id")).distinct().withColumn(
        "shown", F.split(F.when(F.col("folded"), template(F.concat_ws(" ", "words"), True)).otherwise(
            template(F.concat_ws(" ", "words"))), " "))
    asked = asked.where(F.size(F.filter("shown", lambda w: ~w.startswith("\u0001") & (w != ""))) >= LEAST_WORDS)
    # whether a window has enough words besides its names
    telling = F.max(~F.col("folded")).over(Window.partitionBy("item_id", "at"))
    asked = asked.withColumn("telling", telling).drop("folded").withColumnsRenamed({"at": "asked_at", "words": "asked"})
    place = F.struct("asked_at", "telling")
    sizes = asked.groupBy("item_id").agg(F.count_distinct("asked_at").alias("n_windows"),
                                         F.count_distinct(F.when(F.col("telling"), F.col("asked_at"))).alias("n_telling"))
    met = _with_words(docs, "doc_id", _windows(docs, "doc_id").drop("folded").join(asked, "window"))
    # the values behind placeholders, old and new, without the punctuation around them
    bare = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
    values = F.filter(F.arrays_zip("shown", "asked", "words"), lambda v: v["shown"].startswith("\u0001"))
    values = F.transform(values, lambda v: F.struct(F.lower(F.regexp_replace(v["asked"], bare, "")).alias("old"),
                                                    F.lower(F.regexp_replace(v["words"], bare, "")).alias("new")))
    # one alignment of a document with a question holds no more values than the question
    placed = met.groupBy("doc_id", "item_id", (F.col("at") - F.col("asked_at")).alias("_offset")).agg(
        F.collect_set(place).alias("_at"), F.array_distinct(F.flatten(F.collect_set(values))).alias("_values"))
    consistent = F.size("_values") == F.size(F.array_distinct(F.transform("_values", lambda v: v["old"])))
    changed = F.size(F.filter("_values", lambda v: v["old"] != v["new"]))
    found = (placed.where(consistent).select("doc_id", "item_id", changed.alias("_changed"), F.explode("_at").alias("_at"))
             .groupBy("doc_id", "item_id", "_at").agg(F.min("_changed").alias("_changed"))
             .groupBy("doc_id", "item_id").agg(
                 F.count("*").alias("_n"), F.count_if("_at.telling").alias("_n_telling"), F.max("_changed").alias("_changed")))
    share = F.greatest(F.col("_n") / F.col("n_windows"), F.try_divide("_n_telling", "n_telling"))
    return (found.join(sizes, "item_id").withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
            .select("doc_id", "item_id", "share",
                    F.col("_changed").cast("long").alias("n_changed")))


def stored_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark questions in the stored documents."""
    return contaminated(stored(spark, data_dir, "documents"), stored(spark, data_dir, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document contains no benchmark question."""
    copies = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
