"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes the result of
each as Parquet below ``spark.checkpoint.dir`` and gives it to the next, so a run that stops
loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import near_copies, packing, passages, perplexity, secret_scan
from tradelens.llm.tables import table
from tradelens.session import scratch_dir


def _counted(docs: DataFrame) -> DataFrame:
    """n_chars follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return perplexity.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.keep_one_of_each_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that another document has as well."""
    return _counted(passages.remove_repeated_passages(docs))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask keys, tokens and passwords."""
    return _counted(secret_scan.mask_secrets(docs))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [("quality rules", quality), ("near-duplicates", near_duplicates), ("repeated passages", repeated_text), ("secrets", secrets), ("packing", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        path = scratch_dir(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
