"""Encoding text with a SentencePiece vocabulary of merges, and decoding it.

Byte-pair merging with seeded dropout: while a word's possible merges are taken from
an agenda in order of rank, a hash of the seed, the document and the word's place
skips some of them.  So a word is segmented anew wherever it stands, which a model can
be trained on for robustness; every segmentation decodes to the same text.  Without
dropout the result is the library's own encoding.

The vocabulary is read, never trained.  Pieces never join a letter with punctuation
or reach over a blank, so a text is encoded word by word.  The words of many texts are
merged together, each by its own agenda: one numpy step takes the next merge of every
word.  A word that skips nothing is looked up among those that the task has seen.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skein.llm.corpus import stored
from skein.llm.hashing import KEYS, mixed

#: How a vocabulary writes a blank.
BLANK = "▁"
#: Share of merges skipped.
DROPOUT = 0.1
#: Words that a task remembers before it starts anew, and the longest that are merged together.
REMEMBERED, LONGEST = 600_000, 30
#: Words merged together, and texts encoded together.
BLOCK, TEXTS = 8_192, 256
#: Bits for a symbol's position in a word of up to LONGEST characters of four bytes.
PLACE_BITS = 7
#: On an agenda: no merge.
NEVER = np.int32((1 << 31) - 1)

#: Parts of a text that no piece reaches across: words and runs of other characters,
#: each with the blanks before it.
PARTS = re.compile(r" *+(?:[^\W_²]++(?![_²])|[^\w ]++(?![_²])|[^ ]++)| +")
#: The same for vocabularies whose pieces join letters and other characters.
LOOSE_PARTS = re.compile(r" *+[^ ]++| +")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceCoder:
    """Encodes and decodes with the merges in the bytes of one ``.model`` file.

    Inside, a piece is known by its place in the order of merging, so that the
    lowest number on the agenda is the next merge.  The numbers after the last piece
    stand for the 256 bytes, and one more for no symbol.
    """

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> None:
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        byte_ids = {int(vocabulary.id_to_piece(i)[1:-1], 16): i for i in ids if vocabulary.is_byte(i)}
        plain = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        plain.sort(key=lambda i: (-vocabulary.get_score(i), i))
        texts = [vocabulary.id_to_piece(i).replace(BLANK, " ") for i in plain]
        order = {text: n for n, text in enumerate(texts)}
        self.ids = np.array(plain + [byte_ids[b] for b in range(256)], np.int32)
        self.first_byte, self.none = len(plain), len(self.ids)
        self.merges = {(order[text[:cut]] << 32) + order[text[cut:]]: n
                       for n, text in enumerate(texts) for cut in range(1, len(text))
                       if text[:cut] in order and text[cut:] in order}
        self.pairs = np.array([*sorted(self.merges), 1 << 62])
        self.pair_merges = np.array([*map(self.merges.get, self.pairs[:-1].tolist()), 0], np.int32)
        self.characters = np.full(0x110000, -1, np.int32)
        for text, n in order.items():
            if len(text) == 1:
                self.characters[ord(text)] = n
        self.bytes_of = [b""] * len(ids)
        for i, text in zip(plain, texts, strict=True):
            self.bytes_of[i] = text.encode()
        for byte, i in byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        self.parts = PARTS if all(len(PARTS.findall(text)) == 1 for text in texts) else LOOSE_PARTS
        self.limit = np.uint64(min(int(dropout * (1 << 64)), (1 << 64) - 1))
        self.seed = seed
        self._forget()

    def _forget(self) -> None:
        """Starts the table of known words: their numbers, turns, and ids one after the other."""
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.turns, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def skips(self, keys: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """Whether the words of these keys skip the merge that is next in this turn."""
        return mixed(keys + np.array(turn, np.uint64, ndmin=1) * np.uint64(KEYS[1])) < self.limit

    def keys(self, doc_id: int, n_words: int) -> np.ndarray:
        """What the skips in each word of a document follow from."""
        key = np.uint64((self.seed * KEYS[1] + doc_id * KEYS[2]) % (1 << 64))
        return mixed(np.arange(n_words, dtype=np.uint64) * np.uint64(KEYS[0]) + key)

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words in a row, and how many each has.

        A character without a piece is written as its bytes.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, sizes = self.characters[codes], np.fromiter(map(len, words), np.int64, len(words))
        if (missing := symbols < 0).any():
            spelled = codes[missing]
            widths = np.ones(len(codes), np.int64)
            widths[missing] = 1 + (spelled > 0x7F) + (spelled > 0x7FF) + (spelled > 0xFFFF)
            sizes = np.add.reduceat(widths, np.cumsum(sizes) - sizes)
            symbols = np.repeat(symbols, widths)
            symbols[symbols < 0] = self.first_byte + np.frombuffer(
                spelled.tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32)
        return symbols, sizes

    def _agenda(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The entries for merging symbols with their neighbours: the merge, then the place."""
        wanted = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, (self.pair_merges[at] << PLACE_BITS) + place, NEVER).astype(np.int32)

    def _merge_block(self, symbols: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None):
        """Merges words of like length together: the turns, sizes and ids of each.

        Every word is a column with a free cell above and below.  In each turn, every
        word takes its best merge, the leftmost of equal ones, or skips it.
        """
        n, height = len(sizes), int(sizes.max()) + 2
        cells = np.full((n, height), self.none, np.int32)
        places = np.arange(height, dtype=np.int32)
        cells[(places > 0) & (places <= sizes[:, None])] = symbols
        cells = np.ascontiguousarray(cells.T)
        table = np.full((height, n), NEVER, np.int32)
        table[1:-1] = self._agenda(cells[1:-1], cells[2:], places[1:-1, None])
        cell, agenda = cells.reshape(-1), table.reshape(-1)
        after = np.arange(n, n * (height + 1))
        before = after - 2 * n
        turns, turn = np.zeros(n, np.int64), 0
        while len(words := np.flatnonzero((best := table.min(axis=0)) != NEVER)):
            best = best[words]
            left = (best & ((1 << PLACE_BITS) - 1)) * np.int64(n) + words
            turn += 1
            turns[words] = turn
            if keys is not None:
                skipped = self.skips(keys[words], turn - 1)
                agenda[left[skipped]] = NEVER
                left, best = left[~skipped], best[~skipped]
            merged, right = best >> PLACE_BITS, after[left]
            following, previous = after[right], before[left]
            cell[left], cell[right], agenda[right] = merged, self.none, NEVER
            after[left], before[following] = following, left
            agenda[left] = self._agenda(merged, cell[following], best & ((1 << PLACE_BITS) - 1))
            agenda[previous] = self._agenda(cell[previous], merged, previous // n)
        left_over = cells.T != self.none
        return turns, left_over.sum(axis=1), self.ids[cells.T[left_over]]

    def _merge(self, words: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of turns and of ids of each word, and the ids of all in a row."""
        turns, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        if not words:
            return turns, sizes, np.zeros(0, np.int32)
        symbols, lengths = self._symbols(words)
        starts, by_length, parts = np.cumsum(lengths) - lengths, np.argsort(lengths, kind="stable"), []
        for at in range(0, len(words), BLOCK):
            block = by_length[at:at + BLOCK]
            turns[block], sizes[block], ids = self._merge_block(
                symbols[_ranges(starts[block], lengths[block])], lengths[block], None if keys is None else keys[block])
            parts.append(ids)
        ordered = np.empty(int(sizes.sum()), np.int32)
        ordered[_ranges((np.cumsum(sizes) - sizes)[by_length], sizes[by_length])] = np.concatenate(parts)
        return turns, sizes, ordered

    def segment(self, part: str, skipped: set[int]) -> list[int]:
        """Merges the characters of one part of any length, best merge first, leftmost first.

        ``skipped`` has the merges to leave out, by their turn.
        """
        merges, turn, none = self.merges, -1, self.none
        symbols = self._symbols([part])[0].tolist()
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(merged << 32) + i for i in range(end - 1)
                  if (merged := merges.get((symbols[i] << 32) + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            candidate = heappop(agenda)
            merged, left = candidate >> 32, candidate & 0xFFFFFFFF
            right = after[left]
            if right >= end or merges.get((symbols[left] << 32) + symbols[right]) != merged:
                continue  # one of the two has gone into another merge
            turn += 1
            if turn in skipped:
                continue
            symbols[left], symbols[right] = merged, none
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (found := merges.get((merged << 32) + symbols[following])) is not None:
                    heappush(agenda, (found << 32) + left)
            previous = before[left]
            if previous >= 0 and (found := merges.get((symbols[previous] << 32) + merged)) is not None:
                heappush(agenda, (found << 32) + previous)
        return self.ids[[symbol for symbol in symbols if symbol != none]].tolist()

    def encode_all(self, texts: list[str], doc_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The number of piece ids of each text, and the ids of all texts in a row.

        As such vocabularies expect, a blank goes before a text.
        """
        parts = [self.parts.findall(" " + text) if text else [] for text in texts]
        n_parts = np.fromiter(map(len, parts), np.int64, len(parts))
        words = list(chain.from_iterable(parts))
        keys = np.concatenate([np.zeros(0, np.uint64), *map(self.keys, doc_ids, n_parts.tolist())])
        long = {}
        for at in np.flatnonzero(np.fromiter(map(len, words), np.int64, len(words)) > LONGEST).tolist():
            # a merge adds two candidates at most, so no word has more turns than this
            turns = np.arange(3 * 4 * len(words[at]))
            long[at] = self.segment(words[at], set(np.flatnonzero(self.skips(keys[at], turns)).tolist()))
            words[at] = " "  # a stand-in without merges

        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.known), len(self.known) - len(self.turns)))[::-1]
        self.turns, self.sizes, self.pool = map(np.concatenate, zip(
            (self.turns, self.sizes, self.pool), self._merge(new), strict=True))

        # words that skip a merge are merged anew
        turns, open_places, varied = self.turns[numbers], np.arange(len(words)), []
        for turn in range(int(turns.max(initial=0))):
            open_places = open_places[turns[open_places] > turn]
            skipped = self.skips(keys[open_places], turn)
            varied.append(open_places[skipped])
            open_places = open_places[~skipped]
        again = np.concatenate([np.zeros(0, np.int64), *varied])
        _, sizes_again, ids_again = self._merge([words[at] for at in again.tolist()], keys[again])

        sizes, starts = self.sizes[numbers], (np.cumsum(self.sizes) - self.sizes)[numbers]
        sizes[again], starts[again] = sizes_again, len(self.pool) + np.cumsum(sizes_again) - sizes_again
        end = len(self.pool) + len(ids_again)
        for at, ids in long.items():
            sizes[at], starts[at] = len(ids), end
            end += len(ids)
        pool = np.concatenate([self.pool, ids_again, np.fromiter(chain.from_iterable(long.values()), np.int32)])
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(n_parts)]
        return np.diff(ends, prepend=0), pool[_ranges(starts, sizes)]

    def encode(self, text: str, doc_id: int = 0) -> list[int]:
        """Piece ids of one text."""
        return self.encode_all([text], [doc_id])[1].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text that the ids came from, whichever merges were skipped."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def encode_documents(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Piece ids of every whole text.

    Returns one row per row of ``docs``: ``doc_id, n_tokens, token_ids`` and
    ``lossless``, whether the ids decode to the text.  A null text counts as empty and
    has no ids.  Which merges are skipped follows from ``seed``, ``doc_id`` and the word's
    place, so a repeated run gives the same ids.  Only the driver reads ``model_path``.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model, dropout, seed)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                sizes, flat = coder.encode_all(texts, [key or 0 for key in part.column("doc_id").to_pylist()])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                same = [coder.decode(flat[a:b].tolist()) == text for a, b, text in zip(ends[:-1], ends[1:], texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(same)], names=["doc_id", "n_tokens", "token_ids", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, token_ids array<int>, lossless boolean")


def stored_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every stored document, by the vocabulary in the folder TOKENIZER_DIR."""
    return encode_documents(stored(spark, data_dir, "documents"), vocabulary_path())


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary of merges in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
