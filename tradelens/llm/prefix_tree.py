"""The tree of common beginnings of conversations, with figures for each node.

Conversations with the same turns are counted as one sequence. The sequences are sorted, and the
number of turns that neighbours share is held in a sparse table of minima. For any prefix, a
binary search to the left and one to the right give the interval of its members; no stack has to
pass over the rows. Blocks of sequences are searched in their own tasks. All figures of a node
are sums or minima over its interval, so a prefix that reaches over several blocks is put
together from its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.prefix_sums import prefix_sums
from tradelens.llm.tables import settle

BLOCK_ROWS = 8192
# conversation ids that are joined before they are hashed
PIECE_IDS = 1000
TURN_BYTES = 16
NOTHING = sha256().hexdigest()
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "key binary, parent_key binary")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _sequences(conversations: DataFrame) -> DataFrame:
    """conv_id, path (a digest of 16 bytes per turn), sizes (bytes of each text) and seq, a digest of the path."""
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    turn = lambda t: F.substring(F.sha2(F.concat(F.octet_length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")), 256), 1, 2 * TURN_BYTES)
    turns = F.coalesce(F.col("turns"), F.array())
    paths = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, turn), "")).alias("path"),
                                                              F.transform(turns, lambda t: F.octet_length(text(t, "text")).cast("long")).alias("sizes"))
    return settle(paths.withColumn("seq", F.unhex(F.sha2("path", 256))))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per seq over its pieces, which come in order."""
    seq, running = None, None
    done = lambda: pa.record_batch({"seq": pa.array([seq], pa.binary()), "ends_sha256": [running.hexdigest()]})
    for batch in batches:
        for key, ids in zip(batch["seq"], batch["ids"]):
            if key.as_py() == seq:
                running.update(b",")
            else:
                if running:
                    yield done()
                seq, running = key.as_py(), sha256()
            running.update(ids.as_buffer())
    if running:
        yield done()


def _ends(sequences: DataFrame) -> DataFrame:
    """Per seq the hash of its ascending conversation ids, joined in pieces so that no task holds all ids of a common one."""
    placed = prefix_sums(sequences.select("seq", "conv_id"), ["seq", "conv_id"], {"row": F.lit(1)})
    pieces = placed.groupBy("seq", F.floor(F.col("row_before") / PIECE_IDS).alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition("seq").sortWithinPartitions("seq", "piece").select("seq", "ids").mapInArrow(_hash_pieces, "seq binary, ends_sha256 string")


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of row k is the least of the 2^k values from i on."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from ``first`` to ``last`` of each pair, by two rows of the table that overlap."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] - (1 << k) + 1])
    return out


def _extent(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with ``row``; entry i of ``shared`` is for rows i-1 and i."""
    left, right = row.copy(), row.copy()
    for k in range(len(shared) - 1, -1, -1):
        step = 1 << k
        at = np.flatnonzero(left >= step)
        at = at[shared[k][left[at] - step + 1] >= depth[at]]
        left[at] -= step
        at = np.flatnonzero(right + step < rows)
        at = at[shared[k][right[at] + 1] >= depth[at]]
        right[at] += step
    return left, right


def _shared_turns(paths: list[bytes | None]) -> np.ndarray:
    """Turns that each path shares with the one before it; -1 beside a missing path."""
    turns = np.frombuffer(b"".join(p or b"" for p in paths), np.uint64).reshape(-1, TURN_BYTES // 8)
    length = np.array([len(p or b"") // TURN_BYTES for p in paths])
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(paths)), length)
    place = np.arange(len(row)) - start[row]
    inside = (row > 0) & (place < length[row - 1])
    other = np.where(inside, start[row - 1] + place, 0)
    same = inside & (turns == turns[other]).all(axis=1) if len(row) else inside
    out = length.copy()
    np.minimum.at(out, row[~same], place[~same])
    missing = np.array([p is None for p in paths])
    return np.where(missing[1:] | missing[:-1], -1, out[1:])


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    running, keys = sha256(), []
    for end in range(0, (depth + 1) * TURN_BYTES, TURN_BYTES):
        keys.append(running.digest()[:TURN_BYTES])
        running.update(path[end:end + TURN_BYTES])
    return keys


def _block_nodes(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    """The prefixes of one block of sorted sequences.

    Those that a neighbouring block shares have a key and partial figures. Every prefix is listed
    once, for the first row that has it.
    """
    rows = rows.sort_by("no")
    n = len(rows)
    paths = rows["path"].to_pylist()
    shared = _shared_turns([neighbours["before"][0].as_py(), *paths, neighbours["after"][0].as_py()])  # n + 1 entries
    length = np.array([len(p) // TURN_BYTES for p in paths])
    members, ids = rows["members"].to_numpy(), rows["conv_id"].to_numpy()

    # one candidate per row and depth, from 0 (the root) to the row's length; read[i]: bytes of its turns so far
    start = np.cumsum(length + 1) - length - 1
    row = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(row)) - start[row]
    sizes = np.zeros(len(row), np.int64)
    sizes[depth > 0] = rows["sizes"].combine_chunks().flatten().to_numpy() if length.any() else []
    read = np.cumsum(sizes)
    read -= read[start][row]
    left, right = _extent(_minima(shared[:n]), row, depth, n)

    node = np.flatnonzero(left == row)
    first, last, deep = row[node], right[node], depth[node]
    earlier = (first == 0) & (shared[0] >= deep)  # the block before has it too
    spans = earlier | ((last == n - 1) & (shared[n] >= deep))
    above = start[left[node - (deep > 0)]] + np.maximum(deep - 1, 0)  # the parent where it was first seen
    parent = np.searchsorted(node, above)
    children = np.bincount(parent[(deep > 0) & ~earlier], minlength=len(node))

    def over(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[first]

    whole = read[start + length]
    fresh = whole - read[start + np.maximum(shared[:n], 0)]  # bytes of the turns that the row before lacks
    until = read[node - (deep > 0)]  # bytes before the node's own turn
    count = over(members)
    once = over(fresh) + np.where(earlier, 0, whole[first] - until - fresh[first])
    saved = over(members * whole) - count * until - once
    least = _least(_minima(ids), first, last)

    before, after = _prefix_keys(paths[0], max(shared[0], 0)), _prefix_keys(paths[-1], max(shared[n], 0))
    keys = [None if not s else before[d] if e else after[d] for s, e, d in zip(spans, earlier, deep)]
    ends = rows["ends_sha256"].to_pylist()
    return pa.table({
        "conv_id": least, "depth": deep, "parent_conv_id": pa.array(least[parent], mask=spans[parent] | (deep == 0)), "n_convs": count, "n_children": children,
        "n_leaves": over((shared[1:] < length).astype(np.int64)), "saved_tokens": saved,
        "ends_sha256": pa.array([ends[r] if d == length[r] else None for r, d in zip(first, deep)], pa.string()),
        "key": pa.array(keys, pa.binary()), "parent_key": pa.array([keys[p] if d else None for p, d in zip(parent, deep)], pa.binary())})


def prefix_nodes(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every distinct beginning of ``conversations`` (conv_id, turns: array of (role, text)) as a node of a tree.

    conv_id is the smallest id of its members, the conversations that begin with it, and depth its
    number of turns; the root has none. Further: parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in its subtree, itself included), saved_tokens (text bytes that need
    not be read again below it when members share their turns) and ends_sha256 (of the ascending,
    comma-joined ids of the members that end here).

    Null arrays have no turns, null roles and texts are empty, rows without conv_id are left out,
    other columns are ignored. A repeated row counts again. No conversations, no nodes.
    """
    sequences = _sequences(conversations)
    distinct = sequences.groupBy("seq").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
    placed = prefix_sums(distinct.join(_ends(sequences), "seq").drop("seq"), ["path"], {"row": F.lit(1)})
    rows = settle(placed.withColumn("no", F.col("row_before")).withColumn("block", F.floor(F.col("no") / block_rows)).drop("row_before", "row_total"))
    edges = settle(rows.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last")))
    last = edges.select((F.col("block") + 1).alias("of"), F.col("last").alias("before"))
    first = edges.select((F.col("block") - 1).alias("of"), F.col("first").alias("after"))
    neighbours = edges.select(F.col("block").alias("of")).join(last, "of", "left").join(first, "of", "left")
    parts = settle(rows.groupBy("block").cogroup(neighbours.groupBy("of")).applyInArrow(_block_nodes, NODES))
    spanning = settle(parts.where("key is not null").groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")], *[F.sum(c).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in ("ends_sha256", "parent_key")]))
    nodes = parts.where("key is null").unionByName(spanning)
    parents = spanning.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *SUMS, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
