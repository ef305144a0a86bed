"""Packing tokenised documents into training sequences by powers of two.

A document of n tokens is cut into full sequences and then into pieces whose lengths are
the binary digits of what is left. Each piece is a sequence of its own, so no sequence
crosses documents and none needs padding. Sequences of one length form a bucket, from which
batches of equal shape are drawn.

The text is split as the tokenizer splits it: runs of letters, single digits, runs of other
characters. Each distinct run of a slice is merged once, in numpy rounds. Words with
characters outside ASCII and Latin-1 letters, or with an apostrophe or ``<|``, go through
the tokenizers library, each distinct word once.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm.merge_rounds import PairRanks, merge
from tradelens.llm.tables import table
from tradelens.llm.text_arrays import _BYTE_CODES, _GAP, WIDE_SLICE_BYTES, Texts, slices, span_hashes

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 4096
END_ID = 2
SEQUENCE_BITS = 20  # pieces of one document told apart in a sequence_id

_LETTER, _DIGIT, _OTHER = 1, 2, 3
_KIND = np.full(256, _OTHER, np.int8)
_KIND[_GAP] = 0
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER


class Words:
    """A lower-casing word BPE with word ends, read from its tokenizers file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        # byte-level BPE writes bytes as characters: printable ones as themselves, the rest from U+0100 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in set(printable))}
        self.inside = np.array([ids[shown[b]] for b in range(256)])
        self.at_end = np.array([ids[shown[b] + end] for b in range(256)])
        split = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairRanks(*np.array([(ids[a], ids[b], k, ids[a + b]) for k, (a, b) in enumerate(split)], np.int64).T)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts end to end, and where each text's begin."""
        data, kind = _folded(texts.data)
        odd = _odd_words(texts, kind)
        start, end, strange = _runs(texts, kind, odd)
        _, one, run = np.unique(span_hashes(_BYTE_CODES[data], start, end) + strange.astype(np.uint64), return_index=True, return_inverse=True)
        start_one, end_one, strange_one = start[one], end[one], strange[one]

        plain = np.flatnonzero(~strange_one)
        begin = np.concatenate(([0], np.cumsum((end_one - start_one)[plain])))
        taken = data[np.arange(begin[-1]) + np.repeat(start_one[plain] - begin[:-1], np.diff(begin))]
        symbols = self.inside[taken]
        symbols[begin[1:] - 1] = self.at_end[taken[begin[1:] - 1]]
        merged, at = merge(symbols, begin, self.pairs)

        other = np.flatnonzero(strange_one)
        words = [texts.data[start_one[i]:end_one[i]].tobytes().decode("utf-8") for i in other]
        known = [x.ids for x in self.library.encode_batch_fast(words, add_special_tokens=False)] if words else []
        size = np.zeros(len(one), np.int64)
        size[plain], size[other] = np.diff(at), [len(x) for x in known]
        values = np.concatenate([merged, np.array([i for x in known for i in x], np.int64)])
        where = np.zeros(len(one), np.int64)
        where[plain] = at[:-1]
        where[other] = len(merged) + np.concatenate(([0], np.cumsum(size[other])))[:-1]

        taken = size[run]
        total = np.concatenate(([0], np.cumsum(taken)))
        ids = values[np.arange(total[-1]) + np.repeat(where[run] - total[:-1], taken)]
        return ids, total[np.searchsorted(start, texts.offsets)]


def _folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with letters in lower case, and the kind of each; -1 where only the library can tell.

    The Latin-1 letters are the byte C3 and one of 80 to BF, apart from the signs 97 and B7.
    """
    kind = _KIND[data]
    upper = (data >= 65) & (data <= 90)
    out = data + (upper.astype(np.uint8) << 5)
    high = np.flatnonzero(data >= 0x80)
    if len(high):
        kind[high] = -1
        lead = high[(data[high] == 0xC3)]
        follow = data[lead + 1]
        letter = (follow != 0x97) & (follow != 0xB7)
        lead, follow = lead[letter], follow[letter]
        kind[lead] = kind[lead + 1] = _LETTER
        out[lead + 1] = np.where(follow <= 0x9E, follow + 0x20, follow)
    kind[data == 39] = -1
    if len(data) > 1:
        kind[:-1][(data[:-1] == 60) & (data[1:] == 124)] = -1
    return out, kind


def _odd_words(texts: Texts, kind: np.ndarray) -> np.ndarray:
    """Which words need the library."""
    odd = np.zeros(len(texts.starts), bool)
    odd[np.searchsorted(texts.starts, np.flatnonzero(kind < 0), "right") - 1] = True
    return odd


def _runs(texts: Texts, kind: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and whether odd, of each run; an odd word is one run."""
    head = np.zeros(len(kind) + 1, bool)
    head[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    head[:-1] &= kind != 0
    head[texts.starts] = True
    start = np.flatnonzero(head)
    word = np.cumsum(np.bincount(np.searchsorted(start, texts.starts), minlength=len(start))) - 1
    inner = odd[word] & (start != texts.starts[word])
    start, word = start[~inner], word[~inner]
    end = np.minimum(np.append(start[1:], len(kind))[:len(start)], texts.ends[word])
    return start, end, odd[word]


@lru_cache(maxsize=2)
def load(path: str) -> Words:
    return Words(path)


def piece_lengths(n: int, most: int = MAX_TOKENS) -> list[int]:
    """``n`` as full sequences of ``most`` (a power of two) and then its binary digits, largest first."""
    left = n % most
    return [most] * (n // most) + [1 << k for k in range(most.bit_length() - 1, -1, -1) if left >> k & 1]


def _packed(path: str, most: int, end_id: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(path)
        for batch in batches:
            for texts in slices(batch.column(1), WIDE_SLICE_BYTES):
                ids, begin = words.encode(texts)
                docs = batch.column(0).slice(texts.rows.start, len(texts))
                owner, start, length, number, total, tokens = [], [], [], [], [], []
                for i in range(len(texts)):
                    own = np.append(ids[begin[i]:begin[i + 1]], end_id).astype("<u4")
                    tokens.append(own)
                    at = 0
                    for k, size in enumerate(piece_lengths(len(own), most)):
                        owner.append(i), start.append(at), length.append(size), number.append(k), total.append(len(own))
                        at += size
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))).astype(np.int32)), pa.array(np.concatenate(tokens).view(np.int32)))
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(owner)), *[pa.array(x, pa.int64()) for x in (number, start, length, total)], lists],
                                                 ["doc_id", "piece", "start", "length", "doc_tokens", "ids"])
    return packed


def pack(docs: DataFrame, tokenizer: str, most: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each row of ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is the path of the tokenizers file on every machine. A document is its ids
    and then ``end_id``; a null or empty text is ``end_id`` alone. Returns doc_id, piece (0,
    1, ...), start (ids of the document before it), length (a power of two up to ``most``),
    doc_tokens, ids, sequence_id and offset (always 0). sequence_id is made of doc_id and
    piece, so it is unique where doc_id is and stays the same when a task runs again; it is
    null for a null doc_id. Repeated rows give repeated pieces.
    """
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _packed(tokenizer, most, end_id), "doc_id long, piece long, start long, length long, doc_tokens long, ids array<int>")
    return pieces.withColumns({"sequence_id": F.shiftleft("doc_id", SEQUENCE_BITS) + F.col("piece"), "offset": F.lit(0).cast("long")})


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(batch.schema.get_field_index("ids"))
        values, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        names = [n for n in batch.schema.names if n != "ids"]
        yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.get_field_index(n)) for n in names], pa.array(sums, pa.int64())], [*names, "ids_crc32"])


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids, as little-endian 32-bit numbers, in place of the ids."""
    kept = [f"{name} {kind}" for name, kind in pieces.dtypes if name != "ids"]
    return pieces.mapInArrow(_checksums, ", ".join([*kept, "ids_crc32 long"]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of ``documents`` with the tokenizer in the folder that TOKENIZER_DIR names."""
    pieces = with_checksums(pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
