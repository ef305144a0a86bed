"""Secrets in text: candidates by pattern, false positives removed by a random forest.

Everything runs as DataFrame expressions and Spark ML in the JVM. Candidates are runs of
letters, digits and ``+/_-`` of 12 characters or more with a digit, or of 16 or more
capitals, and whatever is assigned to a name like ``password``. The forest sees their
length, changes between kinds of characters, share of digits, different characters, how much of them dictionary words cover, the path, and the
words before and after. The dictionary is the corpus's own: all words with at least
``WORD_SHARE`` of all occurrences, so it can't hold more than 1 / WORD_SHARE words.

Reviewed findings train it where there are any. ``labelled_by_format`` makes labels without
them: known key formats and assigned values that look random are secrets; plain numbers and
words are not.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import settle, table

_ALPHABET = "A-Za-z0-9+/_\\-"
NAMES = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_ -]?key|access[_ -]?key|auth(?!or(?!i[sz]))|credential|private[_ -]?key)"
ASSIGNED_NAME = NAMES + "\\w*[\"']?\\s*(?:=>|=|:)\\s*[\"']?"
NAMED_VALUE = ASSIGNED_NAME + "$"
_RUN = f"(?=[A-Za-z+/_\\-]{{0,200}}[0-9])(?=[{_ALPHABET}]{{12}})(?![{_ALPHABET}]{{0,100}}?{ASSIGNED_NAME}[^\\s\"'])[{_ALPHABET}]{{12,}}"
# a value ends before a quote, a blank, or the punctuation of the sentence around it
CANDIDATE = f"{ASSIGNED_NAME}[^\\s\"']*[^\\s\"',;.:)\\]}}]|(?<![{_ALPHABET}])(?:{_RUN}|[A-Z]{{16,}})(?![{_ALPHABET}])"
KEY_FORMAT = "^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[baprs]-[A-Za-z0-9-]{10,}$|^AIza[A-Za-z0-9_-]{35}$"
EXAMPLE_PATH = "(?i)(^|[/_.-])(tests?|examples?|samples?|mocks?|fixtures?|docs?)([/_.-]|$)"
CONTEXT = 40  # characters looked at on either side
WORD_SHARE = 2e-5
TRAINING_ROWS = 10_000  # the forest is fitted on at most so many different findings of each label, chosen by hash
FEATURES = ["length", "changes", "digits", "different", "covered", "example_path", "named", "assigned", "quoted", "word_before", "word_after"]
MASK = "[secret removed]"


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, path, start (characters before it), value, before and after, for each candidate in ``docs`` (doc_id, text, source)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    parts = (rows.where(F.col("text").rlike(CANDIDATE))
             .withColumns({"values": F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), "between": F.split("text", CANDIDATE, -1)})
             .select("doc_id", "path", "values", F.transform("between", lambda x: F.length(x)).alias("gaps"),
                     F.transform("between", lambda x: F.struct(F.left(x, F.lit(CONTEXT)).alias("head"), F.right(x, F.lit(CONTEXT)).alias("tail"))).alias("between")))
    # a running sum of what lies before each candidate, in one pass over the list
    starts = F.aggregate(
        F.sequence(F.lit(0), F.size("values") - 1), F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
        lambda s, i: F.struct((s["at"] + F.get("gaps", i) + F.length(F.get("values", i))).alias("at"), F.concat(s["all"], F.array(s["at"] + F.get("gaps", i))).alias("all")))
    each = (parts.withColumn("starts", starts["all"]).select("doc_id", "path", "between", "starts", F.posexplode("values").alias("i", "match"))
            .withColumn("name", F.regexp_extract("match", "^" + ASSIGNED_NAME, 0)))
    return each.select("doc_id", "path", (F.get("starts", F.col("i")) + F.length("name")).alias("start"), F.expr("substring(match, length(name) + 1)").alias("value"),
                       F.right(F.concat(F.get("between", F.col("i"))["tail"], "name"), F.lit(CONTEXT)).alias("before"), F.get("between", F.col("i") + 1)["head"].alias("after"))


def dictionary(docs: DataFrame) -> DataFrame:
    """Words of four letters or more that make up at least WORD_SHARE of all such occurrences."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit("\\p{L}{4,}"), F.lit(0))).alias("word"))
    counted = settle(words.groupBy("word").agg(F.count("*").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    return counted.where(F.col("n") >= WORD_SHARE * total).select("word")


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with the columns of FEATURES. Values repeat, so the dictionary is joined to distinct ones."""
    runs = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    covered = runs.join(F.broadcast(words), "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    length = F.length("value").cast("double")
    return found.join(settle(covered), "value", "left").withColumns({
        "length": length,
        "changes": (F.regexp_count("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1) / length,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / length,
        "different": F.size(F.array_distinct(F.split("value", ""))).cast("double"),
        "covered": F.coalesce(F.col("letters"), F.lit(0)) / length,
        "example_path": flag(F.col("path").rlike(EXAMPLE_PATH)),
        "named": flag(F.col("before").rlike(NAMES)),
        "assigned": flag(F.col("before").rlike("[=:]\\s*[\"']?$")),
        "quoted": flag(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")),
        "word_before": flag(F.col("before").rlike("\\p{L}{2,}\\s+$")),
        "word_after": flag(F.col("after").rlike("^\\s+\\p{L}{2,}")),
    })


def labelled_by_format(found: DataFrame) -> DataFrame:
    """``found`` with label 1.0 or 0.0 where the format tells a secret from a number or word; the rest is left out."""
    value = F.col("value")
    secret = value.rlike(KEY_FORMAT) | (F.col("before").rlike(NAMED_VALUE) & value.rlike("[0-9]|[a-z][A-Z]") & value.rlike("[A-Za-z]") & (F.col("different") >= 6))
    plain = value.rlike("^[0-9+/_\\-]+$|^[A-Z]+$|^[A-Za-z]+[0-9]{1,4}$") | (F.col("covered") > 0.6) | (F.col("different") < 6)
    return found.withColumn("label", F.when(secret, 1.0).when(plain, 0.0)).where("label is not null")


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """The secrets in ``docs`` (doc_id, text, source; other columns are ignored).

    ``findings`` are reviewed candidates, as ``candidates`` returns them, with a ``label`` of
    1.0 (secret) or 0.0; without them, labels come from the format. Returns doc_id, start,
    value and probability for candidates of at least ``threshold``; values of a known key format
    have a probability of 1. Null texts have none; a
    null source is a path without signs of an example. Where the labels are all alike, a
    forest can't be fitted: then exactly the findings that the format names are returned.
    """
    words = settle(dictionary(docs))
    found = settle(with_features(candidates(docs), words))
    labelled = labelled_by_format(found) if findings is None else with_features(findings.drop(*FEATURES), words)
    different = settle(labelled.select("label", *FEATURES, F.xxhash64("value", "before").alias("_order")).distinct())
    secret, plain = (different.where(F.col("label") == label).orderBy("_order").limit(TRAINING_ROWS).drop("_order") for label in (1.0, 0.0))
    sample = settle(secret.unionByName(plain))
    if sample.select("label").distinct().count() < 2:
        return labelled_by_format(found).where("label = 1.0").select("doc_id", "start", "value", F.lit(1.0).alias("probability"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(rows.transform(sample))
    scored = forest.transform(rows.transform(found)).withColumn(
        "probability", F.when(F.col("value").rlike(KEY_FORMAT), 1.0).otherwise(vector_to_array("probability")[1]))
    return scored.where(F.col("probability") >= threshold).select("doc_id", "start", "value", "probability")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a note where it was found; all other columns stay.

    The same characters elsewhere in the text stay as well, unless they were found there too. Of
    rows with the same doc_id, each loses the secrets that it has at the places found.
    """
    places = find_secrets(docs).groupBy(F.col("doc_id").alias("_found_in")).agg(F.sort_array(F.collect_set(F.struct("start", "value"))).alias("_places"))
    joined = docs.join(settle(places), docs["doc_id"].eqNullSafe(F.col("_found_in")) & F.col("_places").isNotNull(), "left")
    text = docs["text"].cast("string")

    def mask(done: Column, place: Column) -> Column:
        """``done`` holds the masked text so far and how many characters of the text it stands for."""
        start, length = place["start"], F.length(place["value"])
        here = (start >= done["upto"]) & (F.substr(text, start + 1, length) == place["value"])
        masked = F.concat(done["masked"], F.substr(text, done["upto"] + 1, start - done["upto"]), F.lit(MASK))
        return F.when(here, F.struct((start + length).alias("upto"), masked.alias("masked"))).otherwise(done)

    masked = F.aggregate("_places", F.struct(F.lit(0).alias("upto"), F.lit("").alias("masked")), mask, lambda done: F.concat(done["masked"], F.substr(text, done["upto"] + 1)))
    return joined.select(*[F.when(F.col("_places").isNull(), docs[c]).otherwise(masked).alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in ``documents``: where they are and a digest of the value, not the value itself."""
    found = find_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability")
