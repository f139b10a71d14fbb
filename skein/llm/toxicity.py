"""Toxicity scores from a small convolutional network, trained here in numpy.

Words and their beginnings are hashed to rows of an embedding table, so that a word never
met before is known by its stem.  Filters of several widths slide over a
text, the strongest answer of each filter over the whole text is kept, and a logistic
layer turns these answers into a score.  Thresholds are calibrated by language: the
language is guessed from the text's commonest words, and scores are shifted so that
0.5 is the best cut for each language.

The network is fitted on a bounded sample of labelled documents and then scores every
whole text, in pieces that overlap by the widest filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.corpus import stored
from skein.llm.hashing import word_hashes

#: Most labelled documents that the network is fitted on.
SAMPLE = 5_000
#: Rows and columns of the embedding table; widths of the filters and filters of each.
ROWS, SIZE, WIDTHS, FILTERS = 1 << 15, 8, (1, 2, 3), 8
#: Letters of the beginnings that a word is known by, besides the word itself.
STEMS = (3, 4, 5, 7)
#: Passes over the sample, documents of a step, and size of a step.
EPOCHS, STEP, RATE = 12, 32, 0.02
#: Words scored at a time.
PIECE = 50_000
#: Very common words by language, to guess the language of a text.
COMMON_WORDS = {"en": ("the", "and", "of", "to", "that", "with"), "de": ("der", "die", "und", "das", "ist", "von"),
                "fr": ("le", "les", "des", "et", "que", "dans"), "es": ("el", "los", "las", "que", "y", "del")}

#: Everything in ASCII that is no letter, as a blank.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def word_rows(text: str | None) -> np.ndarray:
    """The embedding rows of each word: of the word itself, then of its beginnings."""
    letters = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    one_byte = np.where(letters < 128, letters, 128 + letters % 127).astype(np.uint8)  # so that stems count letters
    hashes = word_hashes(one_byte.tobytes().translate(_LETTERS), STEMS)
    return (hashes % np.uint64(ROWS - 1)).astype(np.int32) + 1


#: For each embedding row the number of the language that it is a common word of, or 0.
_LANGUAGES = np.zeros(ROWS, np.int8)
for _number, _words in enumerate(COMMON_WORDS.values(), 1):
    _LANGUAGES[word_rows(" ".join(_words))[:, 0]] = _number


def language(rows: np.ndarray) -> int:
    """The number of the language whose common words a text has most of; 0 for none."""
    counts = np.bincount(_LANGUAGES[rows[:, 0]], minlength=2)
    return int(counts[1:].argmax()) + 1 if counts[1:].any() else 0


class TextNetwork:
    """Embeddings, filters with max pooling, and a logistic layer."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (ROWS, SIZE)).astype(np.float32)
        self.words[0] = 0  # stands before and behind a text
        self.filters = [rng.normal(0, 0.3, (width * SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.top = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.shift = np.zeros(len(COMMON_WORDS) + 1, np.float32)

    def _answers(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter, and the words it was given to."""
        padded = np.pad(rows, ((1, 2), (0, 0)))
        vectors = self.words[padded].sum(axis=1)
        best, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.bias, strict=True):
            last = len(padded) - width + 1
            answers = np.concatenate([vectors[k:last + k] for k in range(width)], axis=1) @ weights + bias
            at = answers.argmax(axis=0)
            best.append(np.maximum(answers[at, np.arange(FILTERS)], 0))
            places.append(padded[at[:, None] + np.arange(width)])
        return np.concatenate(best), places

    def logit(self, rows: np.ndarray) -> float:
        pieces = range(0, max(len(rows), 1), PIECE)
        answers = np.max([self._answers(rows[max(0, i - max(WIDTHS) + 1):i + PIECE])[0] for i in pieces], axis=0)
        return float(answers @ self.top + self.offset[0])

    def score(self, rows: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows) - self.shift[language(rows)], -50, 50))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> None:
        """Gradient steps with a rate per weight that falls with the gradients seen (AdaGrad)."""
        rng = np.random.default_rng(seed)
        params = [self.words, *self.filters, *self.bias, self.top, self.offset]
        seen = [np.full_like(p, 1e-4) for p in params]
        weight = np.where(labels == 1, (labels == 0).sum() / max((labels == 1).sum(), 1), 1.0) ** 0.5
        n = len(WIDTHS)
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), STEP):
                slopes = [np.zeros_like(p) for p in params[1:]]
                touched, word_slopes = [], []
                for i in order[start:start + STEP]:
                    best, places = self._answers(texts[i])
                    error = weight[i] * (1 / (1 + np.exp(-(best @ self.top + self.offset[0]))) - labels[i]) / STEP
                    slopes[-2] += error * best
                    slopes[-1] += error
                    back = (error * self.top * (best > 0)).reshape(n, FILTERS)
                    for k, rows in enumerate(places):
                        slopes[k] += (self.words[rows].sum(axis=2).reshape(FILTERS, -1) * back[k][:, None]).T
                        slopes[n + k] += back[k]
                        touched.append(rows.ravel())
                        slope = (self.filters[k].T * back[k][:, None]).reshape(-1, SIZE)
                        word_slopes.append(np.repeat(slope, 1 + len(STEMS), axis=0))
                rows, place = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(total, place, np.concatenate(word_slopes))
                total[rows == 0] = 0
                seen[0][rows] += total ** 2
                self.words[rows] -= RATE * total / np.sqrt(seen[0][rows])
                for p, s, slope in zip(params[1:], seen[1:], slopes, strict=True):
                    s += slope ** 2
                    p -= RATE * slope / np.sqrt(s)

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Sets each language's shift to the cut with the fewest errors, midway between scores."""
        logits = np.array([self.logit(rows) for rows in texts])
        spoken = np.array([language(rows) for rows in texts])
        for k in range(len(self.shift)):
            mine = spoken == k if len(set(labels[spoken == k])) == 2 else np.ones(len(labels), bool)
            order = np.argsort(logits[mine])
            values, toxic = logits[mine][order], labels[mine][order]
            errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
            cut = int(np.median(np.flatnonzero(errors == errors.min())))
            ends = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
            self.shift[k] = (ends[cut] + ends[cut + 1]) / 2


def fitted(docs: DataFrame, labels: DataFrame, seed: int = 1) -> TextNetwork:
    """A network fitted on the texts of ``docs`` by the ``doc_id, toxic`` of ``labels``.

    Takes SAMPLE labels at most, in the order of a hash, and no rows without a label.  A
    fifth of them calibrates the thresholds.  Without both labels the network is left as
    it starts, and scores mean nothing.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: zlib.crc32(str(r.doc_id).encode()))
    texts = [word_rows(r.text) for r in rows]
    labels = np.array([r.toxic for r in rows], np.float32)
    network = TextNetwork(seed)
    if len(set(labels)) == 2:
        kept = np.arange(len(texts)) % 5 > 0
        network.fit([t for t, k in zip(texts, kept, strict=True) if k], labels[kept], seed)
        aside = labels[~kept]
        network.calibrate(*((texts, labels) if len(set(aside)) < 2 else
                            ([t for t, k in zip(texts, kept, strict=True) if not k], aside)))
    return network


def toxicity_scores(docs: DataFrame, network: TextNetwork) -> DataFrame:
    """The score of every whole text of ``doc_id, text``: ``doc_id, score``, from 0 to 1.

    From 0.5 a text counts as toxic.  Null and empty texts are scored like a text
    without words.  One row for each row of ``docs``.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(word_rows(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def stored_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every stored document: ``doc_id, held_out, score, predicted``.

    Documents with ``held_out`` never lend their labels to the network.
    """
    docs = stored(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = stored(spark, data_dir, "labels").where(~held_out)
    network = fitted(docs, labels)
    return toxicity_scores(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
