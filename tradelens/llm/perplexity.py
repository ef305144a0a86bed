"""Quality rules: word and line counts, and perplexity bands of a Kneser-Ney model.

The model predicts the next byte of a word from the four before it. Spark counts the byte
5-grams of every word of every document, per language, and derives their modified
Kneser-Ney probabilities from those of the lower orders as DataFrames. The most frequent
grams, at most ``SENT_GRAMS``, are sent to every task as sorted arrays. The grams that a
document has beyond these are looked up by a join, so every gram counts with its own
probability at any corpus size.

A document is scored word by word, each distinct word of a slice once. Its log perplexity
must lie in the band of its language: the quartiles of all documents that pass the other
rules, widened by a multiple of the distance between them, and further for short texts, whose
mean varies more. Text above the band is unlike the language, text below it is too uniform. The
band reaches further down, as good text that has many copies is well known to the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import settle, small, table
from tradelens.llm.text_arrays import Texts, _BYTE_CODES, _GAP, mix, slices, span_hashes, spans, windows

ORDER = 5
SENT_GRAMS = 2_000_000  # 12 bytes each in every Python worker
SPREAD_ABOVE = 2.5
SPREAD_BELOW = 5.0
SHORT_WORDS = 100  # a text of so many words may stray 1.4 times as far as a long one
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WAITING_GRAMS = 1_000_000  # counted by a task before they are merged

_START, _END = 2, 3  # control bytes that stand for the edges of a word
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = (np.arange(256) & 0xC0 != 0x80) & ~_GAP  # first byte of a character in a word


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number for each ``lang``, null included, in ``language``; there may be 2**23 of them."""
    codes = rows.select(F.col("lang").alias("code")).distinct()
    numbers = settle(codes.withColumn("language", F.dense_rank().over(Window.orderBy("code")).cast("long")))  # a row per language
    return rows.join(small(numbers), F.col("lang").eqNullSafe(F.col("code"))).drop("lang", "code")


def _distinct_words(texts: Texts, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(an occurrence of each distinct word and language, the distinct word of each word, counts)."""
    key = mix(texts.word_hashes() + np.repeat(languages, np.diff(texts.first)))
    _, at, inverse, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return at, inverse, count


def _grams(texts: Texts, words: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """5-grams of the given words, the edge bytes included, under their language; first gram of each word."""
    start, length = texts.starts[words], (texts.ends - texts.starts)[words]
    begin = np.concatenate(([0], np.cumsum(length + 1)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], length + 1)
    size, first = np.repeat(length, length + 1), np.repeat(start, length + 1)
    owner = np.searchsorted(texts.first, words, "right") - 1
    gram = np.repeat(languages[owner], length + 1)
    for back in range(ORDER - 1, -1, -1):
        place = at - back
        byte = texts.data[np.clip(first + place, 0, max(len(texts.data) - 1, 0))].astype(np.uint64)
        gram = gram << np.uint64(8) | np.where(place < 0, np.uint64(_START), np.where(place >= size, np.uint64(_END), byte))
    return gram, begin


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the grams of this task; merged whenever ``WAITING_GRAMS`` have gathered."""
    grams, counts, waiting = [], [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate(counts), len(keys))

    def rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    for batch in batches:
        languages = batch.column(0).to_numpy().view(np.uint64)
        for texts in slices(batch.column(1)):
            own = languages[texts.rows]
            words, _, count = _distinct_words(texts, own)
            gram, begin = _grams(texts, words, own)
            grams.append(gram)
            counts.append(np.repeat(count, np.diff(begin)).astype(float))
            waiting += len(gram)
            if waiting > WAITING_GRAMS:
                keys, n = merged()
                if len(keys) > WAITING_GRAMS // 2:
                    yield rows(keys, n)
                    keys, n = keys[:0], n[:0]
                grams, counts, waiting = [keys], [n], len(keys)
    if grams:
        yield rows(*merged())


def _suffix(order: int) -> Column:
    """The last ``order`` bytes of a gram, under its language."""
    return F.shiftleft(F.shiftright("gram", 40), 40).bitwiseOR(F.col("gram").bitwiseAND((1 << 8 * order) - 1))


def _discounted(grams: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """Modified Kneser-Ney (gram, n, p) of one order from its counts n and the probabilities of the order below."""
    language, context = F.shiftright("gram", 40).alias("language"), F.shiftright("gram", 8)
    times = [F.count(F.when(F.col("n") == k, 1)).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    seen = grams.groupBy(language).agg(*times)
    share = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    # where a corpus is too small for an estimate, a discount is half its count
    discounts = seen.select("language", *[
        F.greatest(F.lit(0.1 * k), F.least(F.lit(float(k)), F.coalesce(k - (k + 1) * share * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")), F.lit(k / 2)))).alias(f"d{k}")
        for k in (1, 2, 3)])
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    counted = grams.withColumn("language", language).join(F.broadcast(discounts), "language").withColumn("taken", taken).withColumn("context", context)
    contexts = counted.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left"))
    joined = counted.join(contexts, "context").withColumn("suffix", _suffix(order - 1))
    if lower is None:
        below = joined.withColumn("below", F.lit(1 / 256))
    else:
        below = joined.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
    return below.select("gram", "n", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * F.col("below")).alias("p"))


def train(docs: DataFrame) -> DataFrame:
    """The settled model (gram, n, log_p) of all words of ``docs`` (language, text): each 5-gram, how often it occurs, and its log probability."""
    counted = docs.select("language", "text").mapInArrow(_count_grams, "gram long, n long")
    grams = {ORDER: settle(counted.groupBy("gram").agg(F.sum("n").alias("n")))}
    for order in range(ORDER - 1, 0, -1):  # below the highest order, in how many contexts a gram occurs
        grams[order] = grams[order + 1].groupBy(_suffix(order).alias("gram")).agg(F.count("*").alias("n"))
    model = None
    for order in range(1, ORDER + 1):
        model = settle(_discounted(grams[order], order, model))
    return model.select("gram", "n", F.log("p").alias("log_p"))


def frequent_grams(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """The grams in ascending order and log probabilities of the ``most`` frequent ones at most, and whether these are all."""
    sizes = model.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()  # 63 rows at most
    taken, least = 0, 63
    for size, count in sizes:
        if taken + count > most:
            break
        taken, least = taken + count, size
    stored = model.where(F.floor(F.log2("n")) >= least).select("gram", F.col("log_p").cast("float")).toArrow()
    gram, log_p = stored.column(0).to_numpy().view(np.uint64), stored.column(1).to_numpy()
    by = np.argsort(gram)
    return gram[by], log_p[by], taken == sum(count for _, count in sizes)


def _found(grams: np.ndarray, log_p: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The log probabilities of the ``wanted`` grams; not-a-number for those that aren't in ``grams``."""
    if not len(grams):
        return np.full(len(wanted), np.nan)
    at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
    return np.where(grams[at] == wanted, log_p[at].astype(float), np.nan)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _counts(texts: Texts) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word windows."""
    n = len(texts)
    begins, ends = spans(texts.data != 10, texts.offsets)
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, begins)
    begins, ends = begins[worded], ends[worded]
    owner = np.searchsorted(texts.offsets, begins, "right") - 1
    line = mix(span_hashes(_BYTE_CODES[texts.data], begins, ends) + owner.astype(np.uint64))
    _, first = np.unique(line, return_index=True)
    repeated = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    hashed, at, begin = windows(texts.word_hashes(), texts.first, 3)
    window = mix(hashed + np.repeat(np.arange(n), np.diff(begin)).astype(np.uint64))
    _, inverse, count = np.unique(window, return_inverse=True, return_counts=True)
    twice = at[count[inverse] > 1]
    covered = np.zeros(len(texts.starts) + 2, bool)
    for k in range(3):
        covered[twice + k] = True
    return [np.diff(texts.first), _per_text(_LETTER[texts.data], texts.offsets), _per_text(_SYMBOL[texts.data], texts.offsets),
            repeated, _per_text(covered[:-2], texts.first)]


def _rest(grams: np.ndarray, lost: np.ndarray, begin: np.ndarray, inverse: np.ndarray, first: np.ndarray) -> pa.Array:
    """Per text, the ``lost`` grams of all its words."""
    before = np.concatenate(([0], np.cumsum(lost)))[begin]
    count = np.diff(before)[inverse]
    to = np.concatenate(([0], np.cumsum(count)))
    taken = grams[lost][np.arange(to[-1]) + np.repeat(before[inverse] - to[:-1], count)]
    return pa.ListArray.from_arrays(pa.array(to[first].astype(np.int32)), pa.array(taken.view(np.int64)))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(2).to_numpy().view(np.uint64)
            for texts in slices(batch.column(3)):
                own = languages[texts.rows]
                words, inverse, _ = _distinct_words(texts, own)
                gram, begin = _grams(texts, words, own)
                found = _found(*model.value, gram)
                log_p = np.concatenate(([0.0], np.cumsum(np.nan_to_num(found))))
                total = np.concatenate(([0.0], np.cumsum(np.diff(log_p[begin])[inverse])))
                size = np.concatenate(([0], np.cumsum(np.diff(begin)[inverse])))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(texts.rows.start, len(texts)) for k in range(3)], *[pa.array(x.astype(np.int64)) for x in _counts(texts)],
                     pa.array(np.diff(size[texts.first])), pa.array(np.diff(total[texts.first])), _rest(gram, np.isnan(found), begin, inverse, texts.first)],
                    ["row", "doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "steps", "log_p", "rest"])
    return score


def _scored(rows: DataFrame) -> DataFrame:
    """Counts and log_perplexity of each row (doc_id, language, text), under a model of all of them."""
    model = train(rows)
    grams, log_p, whole = frequent_grams(model, SENT_GRAMS)
    sent = rows.sparkSession.sparkContext.broadcast((grams, log_p))
    scored = settle(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "language", "text").mapInArrow(
        _score(sent), "row long, doc_id long, language long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, steps long, log_p double, rest array<long>"))
    sent.destroy()  # the scores are kept
    log_p = F.col("log_p")
    if not whole:
        known = model.select("gram", F.col("log_p").cast("float").alias("more"))
        rest = scored.select("row", F.explode("rest").alias("gram")).join(known, "gram").groupBy("row").agg(F.sum("more").alias("more"))
        scored, log_p = scored.join(rest, "row", "left"), log_p + F.coalesce("more", F.lit(0.0))
    return scored.withColumn("log_perplexity", F.try_divide(-log_p, "steps"))


def quality_verdicts(docs: DataFrame, above: float = SPREAD_ABOVE, below: float = SPREAD_BELOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, lang, text; other columns are ignored).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    three-word windows that occur twice or more), base_failed (under 50 words, or over half
    of the words in such windows), log_perplexity (natural log, per byte; null without
    words) and kept. Null and empty texts have no words and fail. A null ``lang`` is a
    language of its own. Repeated rows count as often as they occur. An empty table gives
    an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    scored = settle(_scored(_numbered(rows)).select("doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity")
                    .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10000)
    bands = scored.where("not base_failed").groupBy("language").agg(quartiles.alias("q")).select(
        "language", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    margin = (F.col("high") - F.col("low")) * F.sqrt(1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    return scored.join(small(settle(bands)), "language", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("low") - below * margin, F.col("high") + above * margin), F.lit(False))).alias("kept"), "log_perplexity")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id has a rejected text; all columns stay. Rows without doc_id are kept."""
    bad = quality_verdicts(docs).where("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(settle(bad), F.col("doc_id") == F.col("_rejected"), "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on ``documents``."""
    return quality_verdicts(table(spark, folder, "documents"))
