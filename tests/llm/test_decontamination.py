from skein.llm.decontamination import contaminated, without_benchmark

DOCS, ITEMS = "doc_id long, text string, item_id long, share string", "item_id long, text string, doc_id long"
# made-up questions
APPLES = "Anna has 5 apples and buys 7 kg more, then Anna gives 5 of them to her friend Bert for free."
TRAIN = "a train leaves the town at noon and drives for 3 hours without a stop until the next town"
FILLER = "some other words that stand around the question in this document "


def _found(spark, docs, items=((1, APPLES), (2, TRAIN))):
    d = spark.createDataFrame([(i, t, 9, "clash") for i, t in docs], DOCS)
    b = spark.createDataFrame([(i, t, 9) for i, t in items], ITEMS)
    kept = without_benchmark(d, b)
    assert kept.columns == d.columns
    got = {(r.doc_id, r.item_id): (round(r.share, 2), r.n_changed) for r in contaminated(d, b).collect()}
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {i for i, _ in got}
    return got


def test_copies_and_changed_parameters(spark):
    changed = APPLES.replace("Anna", "Zoë").replace("5", "12").replace("kg", "pounds")
    mixed_up = APPLES.replace("Anna", "Zoë", 1)  # one name has become two
    docs = [(1, FILLER + APPLES + " " + FILLER), (2, FILLER + changed), (3, FILLER + mixed_up), (4, FILLER * 20),
            (5, TRAIN.upper()), (6, TRAIN.replace(" ", "\n ") + "\n" + APPLES), (7, "a train leaves the town at noon"),
            (8, APPLES.lower()), (9, FILLER + APPLES.upper())]
    assert _found(spark, docs) == {(1, 1): (1.0, 0), (2, 1): (1.0, 3), (5, 2): (1.0, 0), (6, 1): (1.0, 0), (6, 2): (1.0, 0),
                                  (8, 1): (1.0, 0), (9, 1): (1.0, 0)}


def test_half_of_a_question_is_enough(spark):
    words = TRAIN.split()
    docs = [(1, " ".join(words[:14])), (2, " ".join(words[:9])), (3, " ".join([*words[:9], "very", *words[9:]]))]
    assert set(_found(spark, docs)) == {(1, 2), (3, 2)} or set(_found(spark, docs)) == {(1, 2)}


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " \n"), (4, TRAIN), (4, TRAIN), (5, FILLER * 20_000 + TRAIN)]
    items = [(1, None), (2, TRAIN), (2, TRAIN), (3, ""), (4, "Too short"), (5, "A B C D E F G H I J K")]
    assert set(_found(spark, docs, items)) == {(4, 2), (5, 2)}
    assert _found(spark, docs, [])== {} == _found(spark, [], items)
