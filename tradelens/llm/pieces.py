"""Encoding with a SentencePiece BPE model, and decoding, over whole columns of text.

A unit is a run of spaces with the characters up to the next one; no piece of the model
crosses from another character to a space, so units are merged on their own and each
distinct one of a slice once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.merge_rounds import PairRanks, gather, merge
from tradelens.llm.tables import table
from tradelens.llm.text_arrays import _BYTE_CODES, WIDE_SLICE_BYTES, slices, span_hashes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"


class Pieces:
    """The pieces of a model as merge ranks. Characters outside it are written as their bytes."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.library
        normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = {model.id_to_piece(i): i for i in normal}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        singles = {c for piece in text for c in piece}
        ids = text | {c: len(model) + k for k, c in enumerate(sorted(singles - text.keys()))}
        order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in normal}, reverse=True))}
        pairs = [(ids[piece[:k]], ids[piece[k:]], order[model.get_score(i)], i) for piece, i in text.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        self.pairs = PairRanks(*np.array(pairs, np.int64).T)
        # a character without a piece keeps its code point, as a negative symbol that no pair holds
        self.of_character = -np.arange(1, 0x110001)
        for c in singles:
            self.of_character[ord(c)] = ids[c] if c in text else -ord(c) - 1
        self.of_character[32] = ids[SPACE]

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(rows, ids of these texts end to end, where each text's begin)."""
        column = pc.fill_null(column, "")
        column = pc.replace_substring(column, SPACE, " ")
        lead = pc.if_else(pc.equal(pc.binary_length(column), 0), "", " ")  # the model puts a space before a text
        for texts in slices(pc.binary_join_element_wise(lead.cast(column.type), column, pa.scalar("", column.type)), WIDE_SLICE_BYTES):
            data, space = texts.data, texts.data == 32
            head = space.copy()
            head[1:] &= ~space[:-1]
            at = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            head[at] = True
            start = np.flatnonzero(head)
            end = np.append(start[1:], len(data))[:len(start)]
            _, one, unit = np.unique(span_hashes(_BYTE_CODES[data], start, end), return_index=True, return_inverse=True)
            ids, begin = self._merged(data, start[one], end[one])
            first = np.searchsorted(start, texts.offsets)
            ids, at = gather(ids, begin, unit)
            yield texts.rows, ids, at[first]

    def _merged(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken, begin = _spans(data, start, end)
        letters = np.frombuffer(taken.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        lead = np.concatenate(([0], np.cumsum(taken & 0xC0 != 0x80)))
        symbols, at = merge(self.of_character[letters], lead[begin], self.pairs)
        return self._with_bytes(symbols, at)

    def _with_bytes(self, symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odd = np.flatnonzero(symbols < 0)
        if not len(odd):
            return symbols, at
        points = -symbols[odd] - 1
        size = np.ones(len(symbols), np.int64)
        size[odd] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        where = np.concatenate(([0], np.cumsum(size)))
        out = np.repeat(symbols, size)
        out[out < 0] = self.bytes[np.frombuffer(points.astype(np.uint32).tobytes().decode("utf-32-le").encode("utf-8"), np.uint8)]
        return out, where[at]


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """data[start:end] of all spans end to end, and where each begins."""
    begin = np.concatenate(([0], np.cumsum(end - start)))
    return data[np.arange(begin[-1]) + np.repeat(start - begin[:-1], end - start)], begin


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    return Pieces(path)


def _digests(path: str):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(path)
        numbers = [str(i) for i in range(len(pieces.library))]
        for batch in batches:
            for rows, ids, begin in pieces.encode(batch.column(1)):
                listed = [ids[begin[i]:begin[i + 1]].tolist() for i in range(len(begin) - 1)]
                decoded = pieces.library.decode(listed, num_threads=1) if listed else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, rows.stop - rows.start), pa.array(np.diff(begin)),
                     pa.array([hashlib.sha256(",".join([numbers[i] for i in own]).encode()).hexdigest() for own in listed], pa.string()),
                     pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return digests


def _encoded(path: str):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, begin in load(path).encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(rows.start, rows.stop - rows.start),
                                                  pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])
    return encoded


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (doc_id, text; other columns are ignored).

    ``model`` is the path of a SentencePiece BPE model with byte fallback, present on every
    machine. The ids equal the library's, without begin and end ids. A null or empty text
    has no ids; repeated rows give repeated rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_encoded(model), "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """Encode each text, decode its ids again, and return the number of ids and digests of both.

    Rows are treated as by ``encode_documents``; ids are hashed as decimal numbers joined by commas.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _digests(model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding digests of ``documents`` with the model in the folder that TOKENIZER_DIR names."""
    return encoding_digests(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
