import random

from skein.llm.outliers import quality_verdicts, sound_documents

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def test_counts_and_base_rules(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, "a b c a b c"), (4, "x #1\nx #1\n\n \n"), (5, prose), (5, prose), (6, "same thing " * 40)]
    docs = spark.createDataFrame([(i, t, None, "s", "clash") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    counts = {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for i, r in got.items()}
    assert counts[1] == counts[2] == (0, 0, 0, 0, 0)
    assert counts[3] == (6, 6, 0, 0, 6) and counts[4] == (4, 6, 2, 1, 0) and counts[6] == (80, 360, 0, 0, 80)
    assert {i for i, r in got.items() if r.base_failed} == {1, 2, 3, 4, 6} and got[5].kept
    assert [r.doc_id for r in sound_documents(docs).collect()] == [5, 5]
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_a_small_source_is_compared_with_all_of_its_language(spark):
    rng = random.Random(1)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(120)) for _ in range(250)]
    # made-up junk: long words in capitals with marks
    junk = [" ".join("".join(rng.choices("ABCDEFGH#%", k=25)) for _ in range(120)) for _ in range(30)]
    rows = [(i, text, "en", "large" if i < 250 else "small", "") for i, text in enumerate(prose + junk)]
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(250, 280))
