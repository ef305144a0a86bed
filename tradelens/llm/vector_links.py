"""Near-equal embeddings by Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised, so a cosine of 0.98 is a distance of 0.2. A table hashes each vector
by ``PROJECTIONS`` random Gaussian projections, shifted and cut into steps of ``WIDTH``; near
vectors mostly fall into the same steps. With 16 tables, a pair at a cosine of exactly 0.98
shares a bucket in 99.8 % of cases and closer pairs more often, while unrelated vectors
rarely do.

All vectors of a bucket are compared as matrix products. A bucket with more than
``BLOCK`` vectors is dealt by hash into blocks, and each two blocks meet in a task of their
own, so neither memory nor time of a task depends on the size of a bucket. Links aren't
written out: a task returns how many each vector has and the smallest vector it is joined to.
A pair that shares several buckets counts in the first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.tables import settle, table
from tradelens.llm.text_arrays import mix

TABLES = 16
PROJECTIONS = 10
WIDTH = 1.5
BLOCK = 512
CALL_ROWS = 2000
MIN_COSINE = 0.98


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """vec_id, vector and a bucket key per table, for vectors that can link."""
    for batch in batches:
        ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2)
        rows = {}
        for i, vector in enumerate(vectors):
            if vector.is_valid and labels[i] is not None and not vector.values.null_count:
                own = vector.values.to_numpy()
                if np.isfinite(own).all() and own.any():
                    rows.setdefault(len(own), []).append(i)
        for size, chosen in rows.items():
            matrix = np.stack([vectors[i].values.to_numpy() for i in chosen]).astype(np.float64)
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that no square overflows
            unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            random = np.random.default_rng(size)
            steps = np.floor((unit @ random.standard_normal((size, TABLES * PROJECTIONS)) + random.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH)
            steps = steps.astype(np.int64).view(np.uint64).reshape(len(chosen), TABLES, PROJECTIONS)
            label = np.array([zlib.crc32(labels[i].encode()) for i in chosen], np.uint64)
            keys = mix(label[:, None] * np.uint64(0x2545F4914F6CDD1D) + np.arange(TABLES, dtype=np.uint64) + np.uint64(size << 8))
            for k in range(PROJECTIONS):
                keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + steps[:, :, k])
            n = np.arange(len(chosen) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[chosen]), pa.array([labels[i] for i in chosen]), pa.ListArray.from_arrays(n * size, pa.array(unit.ravel())),
                 pa.ListArray.from_arrays(n * TABLES, pa.array(keys.view(np.int64).ravel()))], ["vec_id", "label", "unit", "keys"])


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index joined to each index by a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        column = lambda name: group.column(name).to_numpy()
        order = np.lexsort((column("vec_id"), column("two"), column("one"), column("key")))
        ids, block, turn, key, one, two = (column(name)[order] for name in ("vec_id", "block", "table", "key", "one", "two"))
        same = (key[1:] == key[:-1]) & (one[1:] == one[:-1]) & (two[1:] == two[:-1])
        label = np.unique(column("label").astype(str), return_inverse=True)[1][order]
        # vectors of different lengths never share a key, so they only need a place of their own
        units = group.column("unit").combine_chunks()
        start, values = units.offsets.to_numpy(), units.values.to_numpy()
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        edges = np.flatnonzero(np.concatenate(([True], ~same, [True])))
        out_ids, out_links, out_low = [], [], []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a < 2:
                continue
            unit = np.stack([values[start[i]:start[i + 1]] for i in order[a:b]])
            linked = unit @ unit.T >= cosine
            linked &= label[a:b, None] == label[None, a:b]
            np.fill_diagonal(linked, False)
            if one[a] != two[a]:  # within a block, another group compares
                linked &= block[a:b, None] != block[None, a:b]
            if not linked.any():
                continue
            for k in range(turn[a]):
                linked &= keys[a:b, None, k] != keys[None, a:b, k]
            some = linked.any(axis=1)
            out_ids.append(ids[a:b][some])
            out_links.append(linked.sum(axis=1)[some])
            out_low.append(ids[a:b][_roots(linked)[some]])
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        return pa.table({"vec_id": joined(out_ids), "links": joined(out_links), "low": joined(out_low)})
    return compare


def linked_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Links between rows of ``vectors`` (vec_id, embedding, label; other columns are ignored).

    Two vectors link when their labels are equal and not null and their cosine is at least
    ``cosine``. Returns for each row vec_id, n_links (vectors linked to it), component_id
    (smallest vec_id reachable by links) and kept (vec_id is that one). Vectors that are null,
    empty, zero, or hold nulls or non-finite numbers, and such of different lengths, don't
    link. vec_id must be unique and not null; rows without one are dropped. An empty table
    gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    hashed = settle(rows.mapInArrow(_hashed, "vec_id long, label string, unit array<double>, keys array<long>"))
    entries = hashed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    buckets = settle(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = entries.join(buckets.drop("n"), "key").withColumn("block", F.pmod(F.xxhash64("vec_id", "table"), "blocks").cast("int"))
    # each block meets itself and every other one, each in a group of its own
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = placed.select("vec_id", "table", "key", "block", other.alias("other")).select(
        "vec_id", "table", "key", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    # a call for every small bucket would cost more than its work, so about CALL_ROWS rows share one
    rows_met = buckets.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    call = F.pmod(F.xxhash64("key", "one", "two"), F.lit(rows_met // CALL_ROWS + 1)).alias("call")
    counted = settle(met.select("*", call).join(hashed, "vec_id").groupBy("call").applyInArrow(_compare(cosine), "vec_id long, links long, low long"))
    groups = connected_components(counted.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    links = counted.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (rows.select("vec_id").join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all ``embeddings`` at a cosine of 0.98."""
    return linked_vectors(table(spark, folder, "embeddings"))
