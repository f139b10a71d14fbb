"""Groups of near-copies: an exact Jaccard join of word n-gram sets over prefix trees.

Each text becomes the set of its n-grams.  Texts are gathered in small batches, and
a batch is joined over a prefix tree: the sets, in one order, share the path of
their common beginning, so the overlap with a path is counted once for all sets on
it, and a subtree is left out as soon as the n-grams still to come cannot reach the
needed overlap.

Two rounds find every link.  The first gathers texts with a common min-hash, which
links nearly all copies.  The second is exhaustive: two sets similar enough share
one of their rarest n-grams, so texts that do are gathered too, unless the first
round has linked them already.  Groups of any size are joined in blocks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.components import connected
from skein.llm.corpus import stored, written
from skein.llm.hashing import BASE, KEYS, mixed, word_hashes

#: Words of an n-gram.
WORDS = 5
#: Similarity of linked sets: common n-grams of all, as a fraction.
SHARE = (4, 5)
#: One in so many n-grams is looked at beyond those that prove a link possible; texts
#: that share a passage only then drop out before they are compared.
MORE = 20
#: Most texts in a block; a batch holds two blocks at most.
BLOCK = 256
#: N-grams are counted in this many bins to tell rare ones from frequent ones.
BINS = 1 << 16

#: A-Z in lower case, and every character that parts words as a blank.
_FOLDED = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def ngram_set(text: str | None) -> np.ndarray:
    """The hashes of a text's distinct n-grams, in order.

    A text with fewer words than an n-gram has its whole sequence of words as one;
    a text without words has none.
    """
    words = word_hashes((text or "").encode().translate(_FOLDED))[:, 0]
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(WORDS, len(words))
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        grams = grams * np.uint64(BASE) + words[k:k + len(grams)]
    return np.unique(mixed(grams))


def set_id(grams: np.ndarray) -> int:
    """A number for a set, the same for equal sets."""
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, number and min-hashes; last the bins' counts."""
    names, counts = ["doc_id", "n", "node", "keys", "counts"], np.zeros(BINS, np.int64)
    for batch in batches:
        rows, bins = [], []
        for text in batch.column("text"):
            grams = ngram_set(text.as_py())
            bins.append(grams >> np.uint64(48))
            keys = [int((grams * np.uint64(k)).min().view(np.int64)) for k in KEYS] if len(grams) else []
            rows.append((len(grams), set_id(grams) if keys else None, keys))
        if rows:
            counts += np.bincount(np.concatenate(bins).astype(np.int64), minlength=BINS)
            n, node, keys = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.nulls(len(rows), pa.list_(pa.int64()))], names=names)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
         pa.nulls(1, pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))], names=names)


def _rarest(order: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text the n-grams of which a similar text must share some.

    ``order`` ranks the bins, those with the fewest n-grams first.  Sets with enough
    n-grams in common to be similar share one of their first ones at the latest when
    all others that they may differ in have come before; with each further n-gram
    that is looked at, they share one more.
    """
    over, under = SHARE

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, nodes = [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py())
                if size := len(grams):
                    head = size - -(-size * over // under) + 1 + size // MORE
                    found.append(grams[np.argsort(order[grams >> np.uint64(48)], kind="stable")[:head]])
                    nodes.append(np.full(head, set_id(grams)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(nodes))],
                    names=["key", "node"])

    return rarest


def _by_key(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[np.ndarray]]:
    """Columns of whole keys, from batches sorted by the first column."""
    rest = None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
        if rest is not None:
            rows = [np.concatenate(pair) for pair in zip(rest, rows, strict=True)]
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        if last:
            yield [c[:last] for c in rows]
        rest = [c[last:] for c in rows]
    if rest is not None and len(rest[0]):
        yield rest


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    return np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose key belongs to two sets or more, each pair of key and set once.

    The smallest set becomes the key, so that what near-copies share has few keys.
    """
    for keys, nodes in _by_key(batches, "key", "node"):
        new = _changes(keys, nodes)
        keys, nodes = keys[new], nodes[new]
        first = _changes(keys)
        several = np.diff(np.append(np.flatnonzero(first), len(keys)))[np.cumsum(first) - 1] > 1
        if several.any():
            least = nodes[np.flatnonzero(first)][np.cumsum(first) - 1]
            yield pa.RecordBatch.from_arrays([pa.array(least[several]), pa.array(nodes[several])], names=["key", "node"])


def _gathered(across: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of the texts of one key, as rows of ``batch, node, label``.

    Texts with one label are linked already.  A key with more texts than a block
    gives a batch for each pair of blocks with unlinked texts if ``across``, else
    one for each block.
    """
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, labels, nodes in _by_key(batches, "key", "label", "node"):
            found = []
            for start, end in pairwise([*np.flatnonzero(_changes(keys)), len(keys)]):
                cuts = [*range(start, end, BLOCK), end]
                blocks = [np.arange(*cut) for cut in pairwise(cuts)]
                sets = ((np.append(a, b) for i, a in enumerate(blocks) for b in blocks[i + 1:])
                        if across and len(blocks) > 1 else blocks)
                for rows in sets:
                    if labels[rows[0]] != labels[rows[-1]]:  # sorted by label
                        found.append((np.full(len(rows), set_id(np.sort(nodes[rows]))), nodes[rows], labels[rows]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 names=["batch", "node", "label"])

    return gathered


class PrefixTree:
    """Sorted sets of numbers; sets with a common beginning share its path.

    A branch is ``(path, its end, label, shortest and longest set below, sets that end
    here, branches below)``; the label is None where the sets below differ in it.
    """

    def __init__(self, sets: list[list[int]], labels: list[int]) -> None:
        self.top: list[tuple] = []
        ranked = sorted(range(len(sets)), key=sets.__getitem__)
        todo = [(ranked, 0, self.top)]
        while todo:
            inside, depth, into = todo.pop()
            first, last = sets[inside[0]], sets[inside[-1]]
            end, most = depth, min(len(first), len(last))
            while end < most and first[end] == last[end]:
                end += 1
            below: list[tuple] = []
            sizes = [len(sets[i]) for i in inside]
            known = {labels[i] for i in inside}
            ending = [i for i in inside if len(sets[i]) == end]
            into.append((first[depth:end], end, known.pop() if len(known) == 1 else None,
                         min(sizes), max(sizes), ending, below))
            part: list[int] = []
            for i in inside[len(ending):]:
                if part and sets[part[0]][end] != sets[i][end]:
                    todo.append((part, end, below))
                    part = []
                part.append(i)
            if part:
                todo.append((part, end, below))

    def similar(self, own: list[int], label: int) -> Iterator[int]:
        """The sets similar to ``own`` that have another label."""
        over, under = SHARE
        mine, size = frozenset(own), len(own)
        todo = [(branch, 0) for branch in self.top]
        while todo:
            (path, end, known, shortest, longest, ending, below), common = todo.pop()
            if known == label:
                continue
            common += len(mine.intersection(path))
            to_come = min(size - bisect_right(own, path[-1]), longest - end) if path else size
            if (over + under) * (common + to_come) < over * (size + shortest):
                continue
            if (over + under) * common >= over * (size + end):
                yield from ending
            todo += [(branch, common) for branch in below]


def _joined(sets: list[np.ndarray], labels: list[int]) -> list[int]:
    """For each set the place of the first set that it is linked with, by any chain."""
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))  # frequent first: long common paths
    ordered = [np.sort(part).tolist() for part in np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])]
    tree, root = PrefixTree(ordered, labels), list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    largest = max(set(labels), key=labels.count)  # each link has an end outside it
    for i, own in enumerate(ordered):
        if labels[i] != largest:
            for j in tree.similar(own, labels[i]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(sets))]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins each batch of texts and returns its links as ``node, other``."""
    current, sets = None, {}

    def close() -> Iterator[pa.RecordBatch]:
        if len(sets) > 1:
            nodes, (grams, labels) = list(sets), zip(*sets.values(), strict=True)
            pairs = [(nodes[i], nodes[j]) for i, j in enumerate(_joined(list(grams), list(labels))) if i != j]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs, strict=True)], names=["node", "other"])

    for batch in batches:
        for key, node, label, text in zip(*(batch.column(c) for c in ("batch", "node", "label", "text")), strict=True):
            if key.as_py() != current:
                yield from close()
                current, sets = key.as_py(), {}
            grams = ngram_set(text.as_py())
            if set_id(grams) == node.as_py():  # else another text under the same doc_id
                sets[node.as_py()] = grams, label.as_py()
    yield from close()


def _find_links(rows: DataFrame, across: bool, texts: DataFrame) -> DataFrame:
    """The links among ``texts`` with a common key; ``rows`` has ``key, node, label``."""
    members = (rows.repartition("key").sortWithinPartitions("key", "label", "node")
               .mapInArrow(_gathered(across), "batch bigint, node bigint, label bigint")
               .dropDuplicates(["batch", "node"]))
    return written(members.hint("merge").join(texts, "node").repartition("batch").sortWithinPartitions("batch")
                   .mapInArrow(_links, "node bigint, other bigint"), "set-links")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups documents whose n-gram sets have a Jaccard similarity of 0.8 or more.

    Takes ``doc_id, text``.  Returns one row for each row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.  A
    document without words is linked with nothing.  Rows that share a ``doc_id`` are
    one document with several texts.  A row without a ``doc_id`` has no component and
    links nothing.
    """
    docs = docs.select("doc_id", "text")
    found = written(docs.mapInArrow(
        _summaries, "doc_id bigint, n bigint, node bigint, keys array<bigint>, counts array<bigint>"), "set-summaries")
    sizes = found.select(F.posexplode("counts").alias("bin", "n")).groupBy("bin").agg(F.sum("n").alias("n"))
    counts = np.zeros(BINS, np.int64)
    for row in sizes.collect():  # BINS rows at most
        counts[row.bin] = row.n
    order = np.empty(BINS, np.uint16)
    order[np.argsort(counts, kind="stable")] = np.arange(BINS)

    found = found.where("counts is null").drop("counts")
    homes = found.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    shared = written(docs.mapInArrow(_rarest(order), "key bigint, node bigint")
                     .repartition("key").sortWithinPartitions("key", "node")
                     .mapInArrow(_shared, "key bigint, node bigint"), "shared-ngrams")
    # a similar set has at least SHARE of a text's size, and they share so many of the rarest
    over, under = SHARE
    least = F.floor(F.col("n") * over / (under * MORE)) + 1
    linkable = written(homes.join(shared.groupBy("node").agg(F.count("*").alias("_shared")), "node")
                       .where(F.col("_shared") >= least).drop("_shared", "n"), "linkable-sets")
    homes = homes.select("node", "doc_id")
    # their number grows with the documents, so they are never sent to every executor
    texts = written(linkable.drop("keys").hint("merge").join(docs, "doc_id").select("node", "text"), "linkable-texts")
    close = linkable.select(F.explode("keys").alias("key"), "node", F.col("node").alias("label"))
    links = _find_links(close, False, texts)
    rest = shared.distinct().join(linkable.select("node"), "node").join(connected(links), "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("label"))
    links = links.unionByName(_find_links(rest, True, texts))

    # documents are linked through equal sets, similar sets and texts of one doc_id
    same = found.join(homes.withColumnRenamed("doc_id", "home"), "node").select(
        F.col("doc_id").alias("node"), F.col("home").alias("other"))
    near = (links.join(homes, "node").select("other", F.col("doc_id").alias("a"))
            .join(homes.withColumnRenamed("node", "other"), "other")
            .select(F.col("a").alias("node"), F.col("doc_id").alias("other")))
    groups = connected(same.unionByName(near)).withColumnRenamed("node", "doc_id")
    return found.join(groups, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))


def stored_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every stored document."""
    return similar_groups(stored(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-copies, once.

    Rows without a ``doc_id`` stay.
    """
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(first, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)
            .unionByName(docs.where("doc_id is null")))
