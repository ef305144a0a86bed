"""Master-data lookups and first-row-wins deduplication.

Masters (product, area, channel, postcode, customer, city) are small dimension tables
whose keys are free text and not unique. Facts are joined to them with left joins without
a hint: Spark broadcasts a master from its size, when planning or at run time.

First-row-wins is an aggregation (``min_by`` over a struct ordering), not a window: the
aggregate combines partially on the map side, so a hot key holding a large share of rows
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys`` value: the row with the least ``order_by``; null keys form one group.

    Implemented as ``min_by(struct(row), struct(order))`` so it aggregates partially before
    the shuffle and is safe on skewed keys.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    packed = F.struct(*[F.col(c) for c in others]) if others else F.struct(F.lit(1).alias("_one"))
    agg = df.groupBy(*keys).agg(F.min_by(packed, F.struct(*order)).alias("_first"))
    return agg.select(*keys, *[F.col("_first").getField(c).alias(c) for c in others])


def lookup(facts: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], take: Sequence[str],
           null_safe: bool = True) -> DataFrame:
    """Left join ``facts`` to ``dim`` on (fact column, dim column) ``pairs``, adding ``take``.

    Null matches null when ``null_safe``. Duplicate dim keys multiply fact rows, as a plain
    left join does; deduplicate the dim first (``first_per_key``) when that is not wanted.
    """
    dim_cols = list(dict.fromkeys([rc for _, rc in pairs] + list(take)))
    alias = {c: f"_lk_{i}" for i, c in enumerate(dim_cols)}
    d = dim.select(*[F.col(c).alias(alias[c]) for c in dim_cols])
    cond = None
    for lc, rc in pairs:
        lcol, rcol = facts[lc], d[alias[rc]]
        c = lcol.eqNullSafe(rcol) if null_safe else (lcol == rcol)
        cond = c if cond is None else cond & c
    joined = facts.join(d, cond, "left")
    return joined.select(*[facts[c] for c in facts.columns], *[d[alias[t]].alias(t) for t in take])


def lookup_flag(facts: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], take: Sequence[str],
                flag: str, null_safe: bool = True) -> DataFrame:
    """Like ``lookup`` but also adds a boolean ``flag`` telling whether a dim row matched."""
    marked = dim.withColumn("_lk_hit", F.lit(True))
    out = lookup(facts, marked, pairs, list(take) + ["_lk_hit"], null_safe=null_safe)
    return out.withColumn(flag, F.coalesce(F.col("_lk_hit"), F.lit(False))).drop("_lk_hit")
