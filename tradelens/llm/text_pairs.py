"""Comparing pairs of documents by their texts, with each text sent as rarely as possible."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import settle, small
from tradelens.llm.text_arrays import Texts, slices

PARTNERS = 256  # documents that are compared to one copy of a text


def first_of_each_text(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` (doc_id, text) whose text no smaller doc_id has, and (doc_id, lead) of all others.

    The second names the smallest doc_id with the same text. Null texts are left out.
    """
    prints = texts.where("text is not null").select("doc_id", F.unhex(F.md5("text")).alias("print"))
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last"))
    several = settle(firsts.where("lead < last").select("print", "lead"))
    copies = settle(prints.join(several, "print").where("doc_id <> lead").select("doc_id", "lead"))
    return texts.where("text is not null").join(small(copies.select("doc_id")), "doc_id", "left_anti"), copies


def beside_heads(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (head, block, partner, doc_id, text, ...) for settled ``pairs`` (doc_id, head, ...).

    The documents to compare to one head lie in blocks. Each block is whole in one task and opens with
    the text of the head (partner is false), so that a head is sent once per block, not per pair.
    """
    more = [c for c in pairs.columns if c not in ("doc_id", "head")]
    blocks = pairs.groupBy("head").agg(F.ceil(F.count("*") / PARTNERS).alias("_blocks"))
    placed = pairs.join(blocks, "head").select("doc_id", "head", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).alias("block"), F.lit(True).alias("partner"), *more)
    heads = placed.select(F.col("head").alias("doc_id"), "head", "block", F.lit(False).alias("partner")).distinct()
    sent = settle(placed.unionByName(heads, allowMissingColumns=True))
    return texts.join(small(sent), "doc_id").repartition("head", "block").sortWithinPartitions("head", "block", "partner").select("head", "block", "partner", "doc_id", "text", *more)


def compare(batches: Iterator[pa.RecordBatch], read: Callable[[Texts], list], found: Callable[[dict, object, object], list[tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Go through rows of ``beside_heads``: ``found`` gets a pair's row and what ``read`` made of the two texts."""
    head = None
    for batch in batches:
        partner = batch.column("partner").to_numpy(zero_copy_only=False)
        others = batch.drop_columns(["text"])
        for texts in slices(batch.column("text")):
            out = []
            for i, own in enumerate(read(texts), start=texts.rows.start):
                if not partner[i]:
                    head = own
                else:
                    out += found(others.slice(i, 1).to_pylist()[0], own, head)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema)], schema=schema)


def pieces(values: np.ndarray, begin: np.ndarray) -> list[np.ndarray]:
    """values[begin[i]:begin[i + 1]] for every i."""
    return [values[a:b] for a, b in zip(begin[:-1], begin[1:])]
