"""Pack tokenized documents into fixed-length sequences by exact-complement hashing."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.session import stage_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Rows ranked together; a length that more pieces share is split into more groups.
GROUP_ROWS = 100_000
KEPT_WORDS = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids_crc32", pa.int64())])

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_BORDER = re.compile(r"(?<=\S) ")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    Byte-level BPE never merges across the space before a word, so a word's ids do
    not depend on its neighbours. Ids of recent words are kept; the new words of a
    batch are encoded together. The result equals encoding each text at once.
    """

    def __init__(self, tokenizer_json: str):
        letters = _byte_letters()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
        self._encode = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self._kept: dict[str, bytes] = {}
        # Names of special tokens inside a text stand for these tokens; the longest name counts.
        self._special = {name: np.array([i], dtype="<u4").tobytes() for name, i in special.items()}
        self._name = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def _learn(self, words: list[str]) -> None:
        """Ids of words with the space before them; plain words share one call."""
        plain = [w for w in words if w and not re.search(r"\s", w)]
        ids = np.array(self._encode("".join([" " + w for w in plain])), dtype="<u4")
        starts = np.flatnonzero(self._opens_word[ids])
        raw, edges = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
        self._kept.update((w, raw[a:b]) for w, a, b in zip(plain, edges, edges[1:]))
        for word in set(words) - set(plain):
            self._kept[word] = self._ids(" " + word)

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        named = [any(name in t for name in self._special) for t in texts]
        plain = self._encode_words([t for t, has_name in zip(texts, named) if not has_name])
        for text, has_name in zip(texts, named):
            yield b"".join(self._special.get(part) or self._ids(part) for part in self._name.split(text)) \
                if has_name else next(plain)

    def _encode_words(self, texts: list[str]) -> Iterator[bytes]:
        parts = [_WORD_BORDER.split(t) if t[:1] == " " or _SPACE_AFTER_SPACE.search(t) else t.split(" ")
                 for t in texts]
        if len(self._kept) > KEPT_WORDS:
            self._kept.clear()
        self._learn(list(set(chain.from_iterable(p[1:] for p in parts)) - self._kept.keys()))
        for first, *rest in parts:
            yield self._ids(first) + b"".join(map(self._kept.__getitem__, rest))


def _pieces(tokenizer_json: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_json), array("I", [END_TOKEN]).tobytes()
        for batch in batches:
            # Only a few texts at a time become Python strings.
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    out += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                            for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*out), _PIECES_ARROW)],
                    schema=_PIECES_ARROW)
    return cut


class _Stock:
    """How many pieces of each length are left, and which sums of two they offer."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n > 0}
        self._index()

    def _index(self) -> None:
        self._singles = sum(1 << length for length in self.left)
        self._pairs = 0
        for length in self.left:
            self._pairs |= self._singles << length

    def fill(self, gap: int, pieces: int, held: tuple[int, ...]) -> tuple[int, ...] | None:
        """Lengths of that many left-over pieces, besides those held, whose sum is exactly the gap."""
        if pieces == 1:
            return (gap,) if self.left.get(gap, 0) > held.count(gap) else None
        if pieces == 2 and not self._pairs >> gap & 1:
            return None
        for length, n in self.left.items():
            if length * pieces <= gap and n > held.count(length) and (
                    pieces == 2 or self._pairs >> (gap - length) & 1):
                if rest := self.fill(gap - length, pieces - 1, (*held, length)):
                    return (length, *rest)
        return None

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often the stock holds all of these pieces at once."""
        return min(self.left.get(x, 0) // lengths.count(x) for x in set(lengths))

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
        if any(not self.left[x] for x in set(lengths)):
            self.left = {length: n for length, n in self.left.items() if n}
            self._index()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of all sequences as ``(lengths, how many such sequences)``.

    Longest pieces first, every gap is filled exactly by one, two or three other
    pieces as long as the stock lasts. What is left goes to the fullest sequence
    with room for it. Works on counts per length, so its size depends on the
    capacity alone and not on the number of pieces.
    """
    plan = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    stock = _Stock({length: n for length, n in counts.items() if length < capacity})
    for others in (1, 2, 3):
        for length in sorted(stock.left, reverse=True):
            while length in stock.left and (rest := stock.fill(capacity - length, others, (length,))):
                times = stock.times((length, *rest))
                plan.append(((length, *rest), times))
                stock.take((length, *rest), times)
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(stock.left, reverse=True):
        n = stock.left[length]
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                fit = min(n, capacity // length)
                lengths, times = (length,) * fit, n // fit
                n -= fit * times
            else:
                inside, there = open_by_gap[gap].pop()
                times = min(n, there)
                if there > times:
                    open_by_gap[gap].append((inside, there - times))
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                lengths = (*inside, length)
                n -= times
            open_by_gap.setdefault(capacity - sum(lengths), []).append((lengths, times))
    return plan + [entry for entries in open_by_gap.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Per plan entry and piece: length, ranks from and to, first sequence, offset."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, first + times, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    A document is its token ids and an end token; a null or empty text is the end
    token alone. Only documents longer than a sequence are cut, into full pieces
    after a shorter first one. Returns per piece ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. Repeated rows are packed as often as they occur.

    Only the number of pieces per length reaches the driver, at most ``capacity``
    numbers. The plan made from them has a bounded size too and is broadcast; each
    piece finds its place by its rank among the pieces of its length.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = stage_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_pieces(tokenizer_json, capacity), PIECES), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(_places(plan_sequences(counts, capacity)),
                                   "length long, first long, last long, sequence long, offset long")

    groups = -(-max(1, sum(counts.values())) // GROUP_ROWS)
    order = ("doc_id", "piece", "ids_crc32")
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "group").count()
              .select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ahead")))
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)))
              .join(starts, ["length", "group"])
              .withColumn("rank", F.col("rank") - 1 + F.col("ahead")))
    return (ranked.join(F.broadcast(places), "length").where("rank >= first AND rank < last")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))
