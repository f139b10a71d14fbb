"""Removing passages that occur elsewhere: every byte of a string of LENGTH bytes found twice.

A suffix array of all texts at once fits no machine, so texts are cut into pieces first.
Every string of LENGTH bytes contains one shorter string with the smallest hash, its
anchor.  Equal strings have equal anchors, so only pieces around an anchor that occurs
twice are compared, and only with pieces around the same one.  Pieces that are copies of
each other travel once, with their number.  If an anchor has too many different pieces
around it, longer anchors part them; one of LENGTH bytes has a single piece.

The pieces of a block are joined and their suffixes sorted.  On the Burrows-Wheeler
transform of the block, intervals of suffixes with a common beginning are extended
backwards, shortest beginnings first.  Each extension that ends at a new place tells the
common length of two neighbouring suffixes.  The search stops at LENGTH: neighbours that
are not told apart by then have that much in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.corpus import stored, written
from skein.llm.hashing import run_hashes

#: Bytes of a string that must not occur twice.
LENGTH = 200
#: Bytes of an anchor, and of the longer ones where an anchor is too common.
ANCHORS = (64, 168, 192, LENGTH)
#: Most different pieces around an anchor that are compared in one block.
PIECES = 4_000
#: Bytes hashed at a time, and bytes of a block whose suffixes are sorted.
CHUNK, BLOCK = 1 << 20, 1 << 18

_PLACE = ("doc", "text_id", "start", "n")
_PLACES = "doc bigint, text_id bigint, start bigint, n bigint, key bigint, piece bigint"
_PIECES = "key bigint, piece bigint, copies bigint, bytes binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size, least = 1, values
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = width - size
    return np.minimum(least[:len(least) - rest], least[rest:])


def anchored(raw: np.ndarray, ends: np.ndarray, anchor: int) -> np.ndarray:
    """Columns ``start, n, key, piece`` of the pieces of texts that stand behind each other.

    ``ends`` holds the texts' ends in ``raw``.  Each string of LENGTH bytes within a text
    starts at one of the ``n`` places from the ``start`` of one piece.  ``key`` is the hash
    of the piece's anchor, ``piece`` that of all its bytes.
    """
    found = [np.zeros((4, 0), np.int64)]
    for base in range(0, len(raw) - LENGTH + 1, CHUNK):
        part = raw[base:base + CHUNK + LENGTH - 1]
        hashes = run_hashes(part)
        places = np.arange(len(part) - anchor + 1)
        keys = hashes(places, places + anchor)
        low = np.uint64((1 << (CHUNK + LENGTH).bit_length()) - 1)
        least = _least(keys & ~low | places.astype(np.uint64), LENGTH - anchor + 1)
        near = ends[np.searchsorted(ends, base):np.searchsorted(ends, base + len(part), "right")] - base
        cuts = [np.flatnonzero(least[1:] != least[:-1]) + 1, near, near - LENGTH + 1, [0, len(least)]]
        cuts = np.unique(np.concatenate(cuts))
        cuts = cuts[(cuts >= 0) & (cuts <= len(least))]
        starts, stops = cuts[:-1], cuts[1:]
        text_ends = ends[np.searchsorted(ends, base + starts, "right").clip(max=len(ends) - 1)] - base
        whole = starts + LENGTH <= text_ends
        starts, stops = starts[whole], stops[whole]
        key = keys[(least[starts] & low).astype(np.int64)]
        piece = hashes(starts, stops + LENGTH - 1)
        found.append(np.stack([base + starts, stops - starts, key.view(np.int64), piece.view(np.int64)]))
    return np.concatenate(found, axis=1)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow column of texts behind each other, and where each text ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset] if len(texts) else 0
    data = texts.buffers()[2] if len(texts) else None
    ends = np.cumsum(lengths)
    return np.frombuffer(data or b"", np.uint8)[first:first + (ends[-1] if len(ends) else 0)], ends


def _all_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, ends = _joined(batch.column("text"))
        start, *rest = anchored(raw, ends, ANCHORS[0])
        text = np.searchsorted(ends, start, "right")
        start = start - np.concatenate([[0], ends])[text]
        ids = [batch.column(c).to_numpy()[text] for c in ("doc", "text_id")]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*ids, start, *rest)],
                                         names=[*_PLACE, "key", "piece"])


def _parted(anchor: int):
    """Parts pieces by anchors of this length."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, ends = _joined(batch.column("bytes"))
            start, n, key, piece = anchored(raw, ends, anchor)
            of = np.searchsorted(ends, start, "right")
            shift = start - np.concatenate([[0], ends])[of]
            old = [batch.column(c).to_numpy()[of] for c in ("copies", "key", "piece")]
            parts = [raw[a:b].tobytes() for a, b in zip(start, start + n + LENGTH - 1, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (key, piece, old[0])), pa.array(parts, pa.binary()), *map(pa.array, (*old[1:], shift))],
                names=["key", "piece", "copies", "bytes", "old_key", "old_piece", "shift"])

    return part


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the given pieces of each text."""
    for batch in batches:
        rows = []
        for text, pieces in zip(batch.column("text"), batch.column("pieces"), strict=True):
            raw = text.as_py().encode()
            rows += [(p["key"], p["piece"], p["copies"], raw[p["start"]:p["start"] + p["n"] + LENGTH - 1])
                     for p in pieces.as_py()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             names=["key", "piece", "copies", "bytes"])


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The places of a text, read as a ring, in the order of more than LENGTH symbols from there.

    Each sort packs several symbols, later ranks, into one word with the place.  Also
    returns where the first sort told neighbours apart, and how many symbols it looked at.
    """
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    rank, bits, seen, grams = codes[symbols], int(codes[-1]).bit_length(), 1, None
    width, places = len(symbols).bit_length(), np.arange(len(symbols))
    while seen <= LENGTH:
        times, packed = (63 - width) // max(bits, 1), rank
        for k in range(1, times):
            packed = packed << bits | np.roll(rank, -k * seen)
        packed = np.sort(packed << width | places)
        order, packed = packed & (1 << width) - 1, packed >> width
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.concatenate([[False], packed[1:] != packed[:-1]]))
        seen, bits = seen * times, width
        grams = (rank, seen) if grams is None else grams
    begins = grams[0][order]
    return order, begins[1:] != begins[:-1], grams[1]


def repeated_starts(pieces: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the joined pieces, whether LENGTH bytes from there occur twice.

    A piece stands for as many texts as ``copies`` says.  Also returns where each piece
    starts; one place behind each piece parts it from the next.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[starts + sizes - 1] = 0
    suffixes, differ, known = _sorted_suffixes(symbols)
    back = np.empty(len(symbols), np.int64)  # the rank of the suffix that is one byte longer
    back[np.argsort(symbols[suffixes - 1].astype(np.uint16), kind="stable")] = np.arange(len(symbols))

    told = np.concatenate([[True], differ, [True]])  # whether a suffix is known to differ from the one before
    ranks, interval = np.arange(len(symbols)), np.cumsum(told[:-1])
    for _ in range(known, LENGTH):
        longer = np.sort(back[ranks] << 32 | interval)
        ranks, interval = longer >> 32, longer & 0xFFFFFFFF
        last = np.append((interval[1:] != interval[:-1]) | told[ranks[1:]], True)
        ends = ranks[last] + 1
        fresh = ~told[ends]
        told[ends] = True
        interval = np.cumsum(last) - last
        inside = fresh[interval]
        ranks, interval = ranks[inside], interval[inside]
        if not len(ranks):
            break
    alike = np.cumsum(told[:-1]) - 1
    repeated = np.empty(len(symbols), bool)
    repeated[suffixes] = np.bincount(alike, np.repeat(copies, sizes)[suffixes])[alike] > 1
    return repeated, starts


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of places in each piece from which LENGTH bytes occur twice; rows come sorted by key and piece."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        key, piece, copies, texts = zip(*rows, strict=True)
        repeated, starts = repeated_starts(texts, np.array(copies))
        for k in range(LENGTH):  # too near the end of a piece
            repeated[np.append(starts[1:], len(repeated)) - 1 - k] = False
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
        at = np.searchsorted(starts, edges[::2], "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(key)[at]), pa.array(np.array(piece)[at]), pa.array(edges[::2] - starts[at]),
             pa.array(edges[1::2] - starts[at])], names=["key", "piece", "first", "stop"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "piece", "copies", "bytes")), strict=True):
            if rows and row[:2] == rows[-1][:2]:  # cut from equal rows; its copies are counted already
                continue
            if size >= BLOCK and row[0] != rows[-1][0]:
                yield found(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3]) + 1
    if rows:
        yield found(rows)


def _repeated_runs(pieces: DataFrame) -> DataFrame:
    """``key, piece, first, stop``: runs of places in pieces from which LENGTH bytes occur twice."""
    settled, parted = [], []
    for longer in ANCHORS[1:]:
        crowded = written(pieces.groupBy("key").count().where(F.col("count") > PIECES).select("key"), "crowded-anchors")
        settled.append(pieces.join(crowded, "key", "left_anti"))
        if crowded.isEmpty():
            break
        parts = written(pieces.join(crowded, "key", "left_semi").mapInArrow(
            _parted(longer), f"{_PIECES}, old_key bigint, old_piece bigint, shift bigint"), "parts")
        parted.append(parts.select("key", "piece", "old_key", "old_piece", "shift"))
        pieces = written(parts.groupBy("key", "piece").agg(F.sum("copies").alias("copies"), F.first("bytes").alias("bytes")),
                         "longer-anchors")
    else:
        settled.append(pieces)
    runs = written(reduce(DataFrame.unionByName, settled).repartition("key").sortWithinPartitions("key", "piece")
                   .mapInArrow(_repeats, "key bigint, piece bigint, first bigint, stop bigint"), "repeats")
    for parts in reversed(parted):
        runs = runs.unionByName(runs.join(parts, ["key", "piece"]).select(
            F.col("old_key").alias("key"), F.col("old_piece").alias("piece"),
            *[(F.col(c) + F.col("shift")).alias(c) for c in ("first", "stop")]))
    return runs


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc, text_id, spans``: the parts of each text that occur twice, not yet merged."""
    places = written(texts.mapInArrow(_all_places, _PLACES), "anchors")
    twice = places.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    places = written(places.join(twice, "key", "left_semi"), "repeated-anchors")
    first = [F.first(c).alias(c) for c in _PLACE]
    pieces = (places.groupBy("key", "piece").agg(F.count("*").alias("copies"), *first).groupBy("doc", "text_id")
              .agg(F.collect_list(F.struct("start", "n", "key", "piece", "copies")).alias("pieces")))
    runs = _repeated_runs(written(texts.join(pieces, ["doc", "text_id"]).mapInArrow(_cut, _PIECES), "pieces"))
    return places.join(runs, ["key", "piece"]).groupBy("doc", "text_id").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("from"),
        (F.col("start") + F.col("stop") + LENGTH - 1).alias("to"))).alias("spans"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            raw, merged = (text.as_py() or "").encode(), []
            for start, end in sorted((s["from"], s["to"]) for s in spans.as_py() or []):
                if merged and start <= merged[-1]["to"]:
                    merged[-1]["to"] = max(end, merged[-1]["to"])
                else:
                    merged.append({"from": start, "to": end})
            edges = [0, *(x for s in merged for x in (s["from"], s["to"])), len(raw)]
            rows.append((len(raw), merged, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        if rows:
            n_bytes, merged, kept = zip(*rows, strict=True)
            span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(merged, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Takes every byte out of the texts that lies in LENGTH bytes found anywhere else.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, spans, kept``.  ``spans`` are the
    removed parts ``from``, ``to`` (exclusive) in bytes of UTF-8, in order and apart from each
    other; ``kept`` is the rest, as bytes, since a span may end within a character.  Whole
    copies lose everything, as every text is judged as it came.  Null texts are empty; texts
    shorter than LENGTH lose nothing.  Rows may share a ``doc_id`` or have none.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc"),
                        F.xxhash64("text").alias("text_id"))
    spans = repeated_spans(texts.where(F.octet_length("text") >= LENGTH).drop("doc_id"))
    return texts.join(spans, ["doc", "text_id"], "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, "doc_id bigint, n_bytes bigint, spans array<struct<from: bigint, to: bigint>>, kept binary")


def stored_documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored document loses to repeated passages, and the hash of what it keeps."""
    size = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["to"] - s["from"])
    return without_repeated_passages(stored(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
