"""Passages that repeat across documents, wherever they begin: paragraphs of 50 words.

Every 50 consecutive words are a paragraph, wherever a line or sentence ends, so a passage is
found inside any other text. A paragraph's MinHash signature is the smallest of its five-word
shingles under each of a few hash functions. Every function is a band of one row: two paragraphs
collide where one shingle is smallest in both, and the number of bands is chosen so that those at
the threshold hardly ever miss each other. Shingles that say one or two words over and over are
smallest only in paragraphs that hold nothing else, as any text may have some. As passages go on, the shingle is joined to the words
before it or after it, so that common phrases alone bring no documents together.

Copies of a whole text count once. Under a shared key, each document is compared with the one of
the smallest doc_id, its head: the passage must hold 50 words, and the exact Jaccard similarity of
its shingles to the aligned part of the other text must reach the threshold. Two documents may
also share more with each other than with their head. Both then leave the words of the head at
the same place with the same words, so that place and words make their key in the next round, in
which they get a head of their own. That is only done where not all documents of a key have a
passage in common with the head they left there, and rounds go on until no such key is left. Words
between passages that are too few for another one count as part of them. Documents
joined by passages form components; the copy in the document with the larger doc_id is the one to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.tables import kept_while, settle, small, table
from tradelens.llm.text_arrays import Texts, mix, slices, windows
from tradelens.llm.text_pairs import beside_heads, compare, first_of_each_text, pieces

SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 50
RECALL = 0.995  # of pairs of paragraphs at the threshold that share a band
_SPAN = PARAGRAPH_WORDS - SHINGLE_WORDS + 1  # shingles in a paragraph
PHRASE_WORDS = 9  # of a key: a shingle and what stands before or after it
_STEP = 25
_REACH = PARAGRAPH_WORDS - SHINGLE_WORDS  # words beside a shingle that its paragraphs reach


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` consecutive values, by doubling."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - size + width], values[size - width:]) if size > width else values


def _bands(percent: int) -> int:
    """Bands of one row that catch RECALL of the pairs at a similarity of ``percent`` / 100."""
    bands = 1
    while (1 - percent / 100) ** bands > 1 - RECALL:
        bands += 1
    return bands


def _smallest(hashed: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether each shingle is the smallest of a paragraph."""
    n = len(hashed)
    if n < _SPAN:
        return np.zeros(n, bool)
    low = _extreme(hashed, _SPAN, np.minimum)
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    low[owner[:n - _SPAN + 1] != owner[_SPAN - 1:]] = 0
    edge = np.zeros(_SPAN - 1, np.uint64)
    return _extreme(np.concatenate((edge, low, edge)), _SPAN, np.maximum) == hashed


def _monotonous(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the shingles that begin ``at`` these words have every word again two words later."""
    again = np.ones(len(at), bool)
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))  # the last text may be shorter than a shingle
    for k in range(SHINGLE_WORDS - 2):
        again &= padded[at + k] == padded[at + k + 2]
    return again


def _entries(percent: int):
    bands = _bands(percent)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The phrases on both sides of shingles that are the smallest of a paragraph in some band."""
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = texts.word_hashes(fold_case=True)
                shingles, at, begin = windows(words, texts.first, SHINGLE_WORDS)
                last = _monotonous(words, at).astype(np.uint64) << np.uint64(63)
                chosen = np.zeros(len(words), bool)
                for band in range(bands):
                    chosen[at[_smallest(last | mix(shingles + np.uint64(band)) >> np.uint64(1) | np.uint64(1), begin)]] = True
                phrases, at, begin = windows(words, texts.first, PHRASE_WORDS)
                ends = at + PHRASE_WORDS - SHINGLE_WORDS
                long = np.repeat(np.diff(texts.first) >= PARAGRAPH_WORDS, np.diff(begin))
                taken = np.flatnonzero(long & (chosen[at] | chosen[np.minimum(ends, len(words) - 1)])) if len(words) else at
                owner = np.searchsorted(begin, taken, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + texts.rows.start)), pa.array((taken - begin[owner]).astype(np.int32)), pa.array(phrases[taken].view(np.int64))],
                                                 ["doc_id", "at", "key"])
    return entries


def _common(one: np.ndarray, two: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Spans of shingles of ``one`` that repeat a passage of ``two``, as (first, last) indexes."""
    if len(one) < _SPAN or len(two) < _SPAN:
        return []
    order = np.argsort(two, kind="stable")
    ranked = two[order]
    at = np.minimum(np.searchsorted(ranked, one), len(two) - 1)
    shared = ranked[at] == one
    inside = np.concatenate(([0], np.cumsum(shared)))
    counts = inside[_SPAN:] - inside[:-_SPAN]
    place = order[at]

    def alike(a: int, b: int) -> bool:
        own = np.flatnonzero(shared[a:b + 1]) + a
        shift = int(np.median(place[own] - own))
        left = np.unique(one[a:b + 1])
        # the other text from the same shift, or where lines repeat in it, from first to last match
        for begin, end in ((max(a + shift, 0), max(b + shift + 1, 0)), (place[own].min(), place[own].max() + 1)):
            right = np.unique(two[begin:end])
            both = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * both >= percent * (len(left) + len(right) - both):
                return True
        return False

    found, whole = [], True
    # two sets of s shingles with o in common have the similarity o / (2 s - o)
    for a, b in _covered(counts >= 2 * percent * _SPAN / (100 + percent)):
        own = np.flatnonzero(shared[a:b + 1]) + a
        a, b = int(own[0]), int(own[-1])
        if alike(a, b):
            found.append((a, b))
        else:  # too many changes as a whole: what is left are the parts copied word by word
            whole = False
            found += [(a + c, a + d) for c, d in _covered(counts[a:b + 2 - _SPAN] == _SPAN) if alike(a + c, a + d)]
    if whole:
        return found
    last = order[np.minimum(np.searchsorted(ranked, one, "right"), len(two)) - 1]
    own = np.flatnonzero(shared)
    own, there = np.tile(own, 2), np.concatenate((place[own], last[own]))
    return found + [span for span in _aligned(one, two, own, there - own, percent) if not any(a <= span[0] and span[1] <= b for a, b in found)]


def _aligned(one: np.ndarray, two: np.ndarray, own: np.ndarray, shifts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Spans of ``one`` that ``two`` has at one of the ``shifts`` of the shingles ``own``, for texts that repeat parts in another order."""
    by = np.argsort(shifts, kind="stable")
    values, first, counts = np.unique(shifts[by], return_index=True, return_counts=True)
    low, high = (pick.reduceat(own[by], first) for pick in (np.minimum, np.maximum))
    found, known = [], np.zeros(len(one), bool)
    often = np.flatnonzero(counts >= _SPAN // 3)
    for k in often[np.argsort(-counts[often], kind="stable")].tolist():
        if known[max(low[k] - _SPAN, 0):high[k] + _SPAN].all():  # texts that say the same over and over match at many shifts
            continue
        shift = int(values[k])
        begin, end = max(0, -shift), min(len(one), len(two) - shift)
        if end - begin < _SPAN:
            continue
        equal = one[begin:end] == two[begin + shift:end + shift]
        inside = np.concatenate(([0], np.cumsum(equal)))
        for a, b in _covered(inside[_SPAN:] - inside[:-_SPAN] >= 2 * percent * _SPAN / (100 + percent)):
            same = np.flatnonzero(equal[a:b + 1]) + a + begin
            found.append((int(same[0]), int(same[-1])))
            known[same[0]:same[-1] + 1] = True
    return found


def _covered(full: np.ndarray) -> list[tuple[int, int]]:
    """Runs of shingles, as (first, last), that the paragraphs marked in ``full`` cover."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], full, [False])).astype(np.int8)))
    merged: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), (edges[1::2] + _SPAN - 2).tolist(), strict=True):
        if merged and a <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], b
        else:
            merged.append((a, b))
    return merged


def _further(percent: int) -> int:
    """Words that two documents with a common paragraph have in a row beyond a head that lacks it, on one side at least."""
    most = -(-2 * percent * _SPAN // (100 + percent)) - 1 + SHINGLE_WORDS - 1  # that either can share with the head
    return max(1, -(-(PARAGRAPH_WORDS - most) // 2))


def _left_over(spans: list[tuple[int, int]], words: int) -> list[tuple[int, int]]:
    """Stretches of a text of so many ``words`` outside ``spans`` in which another passage has room."""
    free, end = [], 0
    for a, b in [*sorted(spans), (words, words)]:
        if a - end >= PARAGRAPH_WORDS:
            free.append((end, a))
        end = max(end, b)
    return free


def _departures(own: np.ndarray, other: np.ndarray, places: list[int], head: int, further: int) -> list[tuple[int, int]]:
    """(place, key) where ``own`` leaves the words of ``other`` within reach of a shared shingle.

    A place holds two word numbers, of the shingle in ``own`` (upper 32 bits) and in ``other``.
    The key tells the head, where its words are left, to which side, and the next words there; the
    place is the last shingle in common.
    """
    both = np.array(places, np.int64)
    at, there = both >> 32, both & 0xFFFFFFFF
    reach = np.arange(_REACH + _STEP)  # from one shingle for all that were close to it
    out = set()
    for side, step, edge in ((0, -1, -1), (1, 1, SHINGLE_WORDS)):
        mine, others = (x[:, None] + edge + step * reach for x in (at, there))
        inside, outside = (mine >= 0) & (mine < len(own)), (others < 0) | (others >= len(other))
        leaves = inside & (outside | (own[np.clip(mine, 0, len(own) - 1)] != other[np.clip(others, 0, len(other) - 1)]))
        row = np.flatnonzero(leaves.any(axis=1))
        far = leaves[row].argmax(axis=1)
        start, left = mine[row, far], others[row, far]
        end = start + step * (further - 1)
        fits = (end >= 0) & (end < len(own))
        start, left = start[fits], left[fits]
        keys = mix((np.full(len(left), head, np.int64) * 2 + side).view(np.uint64)) ^ left.view(np.uint64)
        for k in range(further):
            keys = mix(keys + own[start + step * k])
        out.update(zip((start + 1 if side == 0 else start - SHINGLE_WORDS).tolist(), keys.view(np.int64).tolist(), strict=True))
    return sorted(out)


def _compared(percent: int):
    schema = pa.schema([("doc_id", pa.int64()), ("copy_of", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("key", pa.int64()), ("linked", pa.bool_())])

    def read(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
        words = texts.word_hashes(fold_case=True)
        shingles, _, begin = windows(words, texts.first, SHINGLE_WORDS)
        return list(zip(pieces(words, texts.first), pieces(shingles, begin), strict=True))

    def found(pair: dict, own: tuple, head: tuple) -> list[tuple]:
        """The passages that the head has as well, and the keys of places where the document has more."""
        spans = [(a, b + SHINGLE_WORDS) for a, b in _common(own[1], head[1], percent)]
        passages = [(pair["doc_id"], pair["head"], a, b, None, None) for a, b in spans]
        if not pair["places"]:
            return passages
        free = _left_over(spans, len(own[0]))
        linked = lambda at: bool(spans) and not any(at < b and at + SHINGLE_WORDS > a for a, b in free)
        return passages + [(pair["doc_id"], None, at, None, key, linked(at)) for at, key in _departures(own[0], head[0], pair["places"], pair["head"], _further(percent))]

    return lambda batches: compare(batches, read, found, schema)


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Passages of ``docs`` (doc_id, text; other columns are ignored) that repeat another document's.

    One row per passage and document compared: doc_id, copy_of (a smaller doc_id whose text
    has the passage), first_word and end_word (its words in the text of doc_id, end
    excluded) and component_id (the smallest doc_id joined to it by such passages). Texts
    that are null or have under 50 words have none, nor do rows without doc_id. Rows with the
    same doc_id are one document, of which any text is compared. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    firsts, copies = first_of_each_text(texts)
    found, same_key = [], Window.partitionBy("key")
    with kept_while(firsts.mapInArrow(_entries(percent), "doc_id long, at int, key long")) as entries:
        entries = entries.withColumn("linked", F.lit(False))
        while True:
            # one shuffle brings the documents of a key together, and most keys end there with one alone
            under = (entries.withColumns({"first": F.min(F.struct("doc_id", "at")).over(same_key), "last": F.max("doc_id").over(same_key), "more": F.count("*").over(same_key) > 2,
                                          "all_linked": F.bool_and("linked").over(same_key)})
                     .where("first.doc_id < last and not all_linked and doc_id <> first.doc_id")
                     .select("doc_id", "at", F.col("first.doc_id").alias("head"), F.col("first.at").alias("head_at"), "more"))
            # where only two documents share a key, neither has more in common with a third one there
            place = F.when(F.col("more"), F.shiftleft(F.col("at").cast("long"), 32) + F.col("head_at"))
            # of shingles close to each other in both texts one is enough
            near = under.groupBy("doc_id", "head", F.col("at") - F.col("head_at"), F.floor(F.col("at") / _STEP)).agg(F.min(place).alias("place"))
            pairs = settle(near.groupBy("doc_id", "head").agg(F.collect_list("place").alias("places")))
            if pairs.isEmpty():
                break
            compared = beside_heads(pairs, firsts).mapInArrow(_compared(percent), "doc_id long, copy_of long, first_word int, end_word int, key long, linked boolean")
            result = settle(compared)
            found.append(result.where("copy_of is not null").drop("key", "linked"))
            entries = result.where("copy_of is null").groupBy("doc_id", F.col("first_word").alias("at"), "key").agg(F.bool_or("linked").alias("linked"))
    whole = settle(texts.join(small(copies), "doc_id").mapInArrow(_word_counts, "doc_id long, copy_of long, first_word int, end_word int"))
    spans = whole
    for some in found:
        spans = spans.unionByName(some)
    spans = settle(spans.distinct())
    groups = connected_components(spans.select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b")))
    return spans.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (doc_id, text, lead) that repeat all of another as one passage, if they are long enough for one."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            words = np.diff(texts.first)
            long = np.flatnonzero(words >= PARAGRAPH_WORDS)
            rows = pa.array(long + texts.rows.start)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("lead").take(rows), pa.array(np.zeros(len(long), np.int32)), pa.array(words[long].astype(np.int32))],
                                             ["doc_id", "copy_of", "first_word", "end_word"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2).to_pylist()
        out = []
        for texts in slices(batch.column(1)):
            for i in range(len(texts)):
                text = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                keep = np.ones(len(text), bool)
                first, n = texts.first[i], texts.first[i + 1] - texts.first[i]
                for span in spans[texts.rows.start + i]:
                    a, b = min(span["first_word"], n), min(span["end_word"], n)
                    if a < b:
                        keep[texts.starts[first + a] - texts.offsets[i]:texts.ends[first + b - 1] - texts.offsets[i]] = False
                out.append(text[keep].tobytes().decode("utf-8"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["_cut_id", "_cut_text"])


def remove_repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all other columns stay.

    The copy in the smallest doc_id stays. Documents of which no word is left are dropped;
    those that had none before are kept.
    """
    spans = repeated_passages(docs, percent).groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    spans = settle(spans)
    cut = settle(docs.join(spans, F.col("doc_id") == F.col("_cut_id")).select("_cut_id", F.col("text").cast("string"), "spans")
                 .mapInArrow(_cut, "_cut_id long, _cut_text string"))
    changed = docs.join(cut, F.col("doc_id") == F.col("_cut_id"), "left")
    gone = F.col("_cut_id").isNotNull() & ~F.col("_cut_text").rlike("[^\\x20\\x09-\\x0D]")
    return changed.where(~gone).select(*[F.when(F.col("_cut_id").isNull(), docs[c]).otherwise(F.col("_cut_text")).alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of ``documents``."""
    return repeated_passages(table(spark, folder, "documents"))
