import random

from skein.operators.table_aggregate import Extremes, TableAggregate, aggregate_table


class Longest(TableAggregate):
    """The longest words of a group, all of them on a tie."""

    def start(self):
        return set()

    def add(self, state, rows):
        return self.merge(state, set(rows["word"]))

    def merge(self, state, other):
        words = state | other
        return {w for w in words if len(w) == max(map(len, words))}

    def finish(self, state):
        return [(word, len(word)) for word in sorted(state)]


def test_user_aggregate_with_null_and_large_groups(spark):
    rows = [("a", "x"), ("a", "yy"), ("a", "zz"), (None, "n"), (None, "nnn"), ("b", "")] + [("hot", "w" * (n % 50)) for n in range(30_000)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, word string").repartition(7)
    got = sorted(aggregate_table(df, "k", Longest(), "word string, size int").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", "yy", 2), ("a", "zz", 2), (None, "nnn", 3), ("b", "", 0), ("hot", "w" * 49, 49)],
                                             key=lambda r: f"Row(k={r[0]!r}, word={r[1]!r}, size={r[2]!r})")
    assert aggregate_table(df.limit(0), "k", Longest(), "word string, size int").count() == 0


def test_extremes_do_not_depend_on_the_split(spark):
    rows = [("s", float(n % 4), n) for n in range(40)] + [("t", 1.0, 5)]
    want = {("s", "high", 1, 3.0, 3), ("s", "high", 2, 3.0, 7), ("s", "low", 1, 0.0, 0), ("s", "low", 2, 0.0, 4),
            ("t", "high", 1, 1.0, 5), ("t", "low", 1, 1.0, 5)}
    for parts in (1, 3, 9):
        df = spark.createDataFrame(rows, "id string, temp double, seq bigint").repartition(parts)
        found = aggregate_table(df, "id", Extremes(2, ["temp", "seq"]), "kind string, rank int, temp double, seq bigint")
        assert {tuple(r) for r in found.collect()} == want
