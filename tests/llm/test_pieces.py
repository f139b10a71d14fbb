import random

import numpy as np
import pytest

from skein.llm.pieces import PieceCoder, encode_documents, vocabulary_path

TEXTS = ["", " ", "  two  blanks ", "Plain words, and more.", "É 𝄞 中文\n\ttabs\r", "▁", "<s> </s> <0x41>", "a" * 5_000]


@pytest.fixture(scope="module")
def model():
    with open(vocabulary_path(), "rb") as file:
        return file.read()


def test_every_segmentation_decodes(model):
    coder = PieceCoder(model, dropout=0.3, seed=4)
    for text in TEXTS:
        if "▁" not in text:
            assert all(coder.decode(coder.encode(text, variant)) == text for variant in range(3))
    text = "several words that have more than one segmentation"
    assert coder.encode(text, 0) != coder.encode(text, 1) and coder.encode(text, 0) == coder.encode(text, 0)


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, token_ids string")
    got = encode_documents(docs, vocabulary_path()).collect()
    assert [r.doc_id for r in got] == [i for i, _ in rows] and all(r.lossless for r in got)
    assert got[0].n_tokens == got[1].n_tokens == 0 and encode_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_a_word_is_segmented_anew_wherever_it_stands(spark, model):
    docs = spark.createDataFrame([(i, "segmentation " * 50) for i in range(60)], "doc_id long, text string")
    got = [r.token_ids for r in encode_documents(docs, vocabulary_path()).collect()]
    assert len(set(map(tuple, got))) == 60
    assert all(len({tuple(ids[i:i + 4]) for i in range(len(ids) - 3)}) > 10 for ids in got)


def test_words_merged_together_as_one_by_one(model):
    coder, rng = PieceCoder(model, dropout=0.2, seed=3), random.Random(2)
    letters = "etaoin shrdlu,.é中𝄞²_\n"
    texts = [*TEXTS, *("".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(200)), "the words " * 9_000]
    sizes, ids = coder.encode_all(texts, list(range(len(texts))))
    alone = []
    for doc_id, text in enumerate(texts):
        parts = coder.parts.findall(" " + text) if text else []
        keys, found = coder.keys(doc_id, len(parts)), []
        for at, part in enumerate(parts):
            found += coder.segment(part, set(np.flatnonzero(coder.skips(keys[at], np.arange(12 * len(part)))).tolist()))
        alone.append(found)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == alone


def test_every_tenth_merge_is_skipped(model):
    coder = PieceCoder(model, dropout=0.1)
    skipped = [coder.skips(coder.keys(doc_id, 10_000), turn).mean() for doc_id in (0, 1, 10**12) for turn in (0, 1, 30)]
    assert all(abs(share - 0.1) < 0.02 for share in skipped)


def test_without_dropout_as_the_library(model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = "Several words, with marks; and internationalization-of-everything-that-is-long 1234."
    assert PieceCoder(model, dropout=0).encode(text) == library.encode(text)
