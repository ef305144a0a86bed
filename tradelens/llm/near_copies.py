"""Near-copies of documents by SuperMinHash signatures, banding and exact checks.

A document's set holds the hashes of its distinct five-word shingles. For every shingle,
SuperMinHash visits the slots of the signature in an order of the shingle's own; the k-th
slot visited gets a value in [k, k + 1), and each slot keeps its smallest value. As the
orders are permutations, slots are filled evenly and the estimate of the similarity varies
less than with independent hashes. Once all slots of a document are filled, later visits
could only bring larger values, so its rounds end there; a document with more shingles than
slots takes a few rounds.

Copies of a text are set aside first. Documents with equal sets form a class, and only its smallest document is compared. Band
keys bring similar classes together. In each round, a class is checked against one other
from a group that it isn't linked to yet; so a group of n copies costs about n checks, not
n * n. When few checks still link, all pairs left apart under a key are compared by their
signatures, and those that look alike are checked. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.tables import gathered, row_count, settle, table
from tradelens.llm.text_arrays import SLICE_BYTES, Texts, mix, slices, windows
from tradelens.llm.text_pairs import beside_heads, compare, first_of_each_text, pieces

SHINGLE_WORDS = 5
SLOTS = 512
BAND_ROWS = 6
BANDS = 21
FIRST_SLOTS = 64  # compared before the whole signature
FEW_LINKS = 0.1  # share of checks that link, below which rounds of one check per document give way to all remaining pairs


def shingle_sets(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, sorted distinct shingle hashes of these texts, where each text's begin)."""
    for texts in slices(column, slice_bytes):
        hashed, _, begin = windows(texts.word_hashes(fold_case=True), texts.first, SHINGLE_WORDS)
        kept, counts = [], np.zeros(len(texts) + 1, np.int64)
        for i in range(len(texts)):
            own = np.unique(hashed[begin[i]:begin[i + 1]])
            kept.append(own)
            counts[i + 1] = len(own)
        yield texts.rows, np.concatenate(kept) if kept else hashed[:0], np.cumsum(counts)


def signatures(items: np.ndarray, begin: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each set, as (sets, slots) of uint32; an empty set gives all ones.

    ``slots`` is a power of two up to 1,024. Item x visits slot (start + k * step) modulo ``slots`` in
    round k, with start and odd step taken from x: a permutation. A value holds the round in
    its upper 10 bits and random bits below.
    """
    n = len(begin) - 1
    out = np.full(n * slots, 0xFFFFFFFF, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(begin))
    start, step = mix(items), mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5)) | np.uint64(1)
    seed = items
    for k in range(slots):
        if not len(owner):
            break
        slot = ((start + np.uint64(k) * step) & np.uint64(slots - 1)).astype(np.int64)
        value = (mix(seed + np.uint64(k)) >> np.uint64(42)).astype(np.uint32) | np.uint32(k << 22)
        np.minimum.at(out, owner * slots + slot, value)
        filled = (out.reshape(n, slots) != 0xFFFFFFFF).all(axis=1)
        left = ~filled[owner]
        owner, start, step, seed = owner[left], start[left], step[left], seed[left]
    return out.reshape(n, slots)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    rows = signature[:, :BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x2545F4914F6CDD1D) + rows[:, :, k])
    return key.view(np.int64)


def _lists(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        for rows, items, begin in shingle_sets(column):
            n = np.diff(begin)
            # two sums over the items tell different sets apart
            sums = [np.where(n > 0, np.add.reduceat(np.append(x, np.uint64(0)), begin[:-1]), np.uint64(0)) for x in (items, mix(items + np.uint64(1)))]
            signature = signatures(items, begin)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(rows.start, rows.stop - rows.start), pa.array(n), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 _lists(_band_keys(signature).ravel(), np.arange(len(n) + 1) * BANDS),
                 _lists((signature & np.uint32(0xFF)).astype(np.uint8).view(np.int8).ravel(), np.arange(len(n) + 1) * SLOTS)],
                ["doc_id", "n_shingles", "set_low", "set_high", "keys", "sketch"])


def _confirm(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def read(texts: Texts) -> list[np.ndarray]:
        hashed, _, begin = windows(texts.word_hashes(fold_case=True), texts.first, SHINGLE_WORDS)
        return [np.unique(own) for own in pieces(hashed, begin)]

    def found(pair: dict, one: np.ndarray, two: np.ndarray) -> list[tuple[int, int]]:
        both = len(np.intersect1d(one, two, assume_unique=True))
        return [(pair["doc_id"], pair["head"])] if both and 100 * both >= percent * (len(one) + len(two) - both) else []

    return lambda batches: compare(batches, read, found, schema)


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The settled pairs (a, b) whose full sets have 100 * intersection >= percent * union."""
    sides = beside_heads(pairs.select(F.col("a").alias("doc_id"), F.col("b").alias("head")), texts)
    return settle(sides.mapInArrow(_confirm(percent), "a long, b long"))


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id (long, unique) and text; other columns are ignored. Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept
    (doc_id is that smallest one). Null and blank texts have an empty set and link with
    nothing. Texts under five words are one shingle, so they link when equal in words.
    Rows without doc_id are dropped; repeated rows give repeated rows. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    every, (texts, same_text) = texts, first_of_each_text(texts)
    features = settle(texts.mapInArrow(_features, "doc_id long, n_shingles long, set_low long, set_high long, keys array<long>, sketch array<tinyint>"))
    full = features.where("n_shingles > 0")
    same = ["set_low", "set_high", "n_shingles"]
    classes = settle(full.groupBy(*same).agg(F.min("doc_id").alias("lead"), F.count("*").alias("members")))
    copies = settle(full.select("doc_id", *same).join(classes.where("members > 1").drop("members"), same).where("doc_id <> lead")
                    .select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))

    leads = full.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    entries = leads.select("doc_id", F.explode("keys").alias("key"))
    shared = settle(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    entries = settle(entries.join(shared, "key"))
    # the original of many copies shares keys with more of them than any copy does
    near = settle(entries.groupBy("doc_id").agg(F.sum("n").alias("near")))
    entries = entries.select("key", "doc_id").join(near, "doc_id").withColumn("group", F.col("doc_id"))
    entries = gathered(entries, row_count(entries))
    links, turn = copies, 0
    while True:
        # under each key with documents of several groups, one document stands for the others to be checked against
        order = F.struct(F.xxhash64("doc_id", F.lit(turn))) if turn else F.struct(-F.col("near"), "doc_id")
        heads = entries.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                           F.min_by(F.struct("doc_id", "group", "near"), order).alias("head")).where("low < high")
        entries = settle(entries.join(settle(heads.select("key", "head")), "key"))
        best = F.min(F.struct(-F.col("head.near"), F.col("head.doc_id").alias("b"))).alias("best")
        pairs = settle(entries.where("group <> head.group").groupBy(F.col("doc_id").alias("a")).agg(best).select("a", "best.b"))
        found = _linked(pairs, texts, percent)
        links, turn = links.unionByName(found), turn + 1
        if row_count(found) <= FEW_LINKS * row_count(pairs):
            break
        groups = connected_components(links)
        entries = (entries.drop("group", "head").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("key", "doc_id", "near", F.coalesce("component", "doc_id").alias("group")))

    # what is left apart under a key and looks alike by the signature
    mixed = entries.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = settle(entries.join(settle(mixed.select("key")), "key").join(leads.select("doc_id", "n_shingles", "keys", "sketch"), "doc_id"))
    one, two = apart.alias("one"), apart.alias("two")

    def alike(slots: int) -> Column:
        equal = F.zip_with(F.slice("one.sketch", 1, slots), F.slice("two.sketch", 1, slots), lambda x, y: x == y)
        return F.size(F.filter(equal, lambda x: x)) >= _least_equal_slots(percent, slots)

    rest = (one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.doc_id") > F.col("two.doc_id"))
                     & (F.col("one.group") != F.col("two.group"))
                     & (100 * F.least("one.n_shingles", "two.n_shingles") >= percent * F.greatest("one.n_shingles", "two.n_shingles"))
                     & (F.array_min(F.array_intersect("one.keys", "two.keys")) == F.col("one.key"))  # once for all keys they share
                     & alike(FIRST_SLOTS) & alike(SLOTS))
            .select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")))
    links = links.unionByName(_linked(settle(rest), texts, percent))
    groups = settle(connected_components(links))
    found = (features.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    found = settle(found)
    # copies belong where their text does, but those without words link with nothing
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("of"))
    copied = same_text.select(F.col("doc_id").alias("of"), F.col("lead").alias("doc_id")).join(found.distinct(), "doc_id").select(F.col("of").alias("doc_id"), "n_shingles", own.alias("component_id"))
    blank = every.where("text is null").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.unionByName(copied).unionByName(blank).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _least_equal_slots(percent: int, slots: int) -> int:
    """Equal slots that a pair at the threshold has but for one case in 30,000 (four deviations)."""
    p = percent / 100
    return int(slots * p - 4 * (slots * p * (1 - p)) ** 0.5)


def keep_one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the near-copies of a document with a smaller doc_id; all columns stay.

    Rows without doc_id are kept, as nothing names them.
    """
    dropped = near_copy_groups(docs, percent).where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(settle(dropped), F.col("doc_id") == F.col("_copy"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of ``documents`` at a similarity of 0.85."""
    return near_copy_groups(table(spark, folder, "documents"), percent=85)
