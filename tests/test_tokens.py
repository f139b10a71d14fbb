"""Tokenizing rules: one literal delimiter, trailing empties dropped."""

import pytest

from skein.functions.tokens import count_parts, explode_words, split_words


@pytest.mark.parametrize("line,words", [
    ("hello world", ["hello", "world"]),
    (" lead", ["", "lead"]),
    ("trail  ", ["trail"]),
    ("a  b", ["a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("tab\there", ["tab\there"]),
    ("Hello, hello", ["Hello,", "hello"]),
    (None, None),
])
def test_split_words(spark, line, words):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_words("line").alias("w")).first().w == words


def test_explode_positions(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "  ")], "seq long, line string")
    got = [tuple(r) for r in explode_words(df).orderBy("seq", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, "")]


def test_comma_and_parts(spark):
    df = spark.createDataFrame([("a,,b,",), ("sensor_88_3",), ("__",)], "v string")
    assert [r.w for r in df.select(split_words("v", ",").alias("w")).collect()] == [
        ["a", "", "b"], ["sensor_88_3"], ["__"]]
    assert [r.n for r in df.select(count_parts("v", "_").alias("n")).collect()] == [1, 3, 0]


def test_word_count_over_a_directory_of_files(spark, tmp_path):
    from skein.plans.words import count_words, read_text_dir
    # made-up lines, with doubled and trailing blanks and an empty line
    lines = ["hello world", "hello  drei ", "", "Hello, hello"]
    for i, chunk in enumerate([lines[:2], lines[2:]]):
        (tmp_path / f"part-{i}.txt").write_text("\n".join(chunk) + "\n")
    got = {r.word: r.ct for r in count_words(read_text_dir(spark, str(tmp_path))).collect()}
    want = {r.word: r.ct for r in count_words(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert got == want == {"hello": 3, "world": 1, "": 2, "drei": 1, "Hello,": 1}
