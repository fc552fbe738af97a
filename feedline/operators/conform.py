"""Conform (silver): make text records fit a feed contract.

Steps, in this order because the order changes results:

1. align   -- normalise column names, backfill contract columns a source lacks with
              NULL, drop the rest, put columns in contract order;
2. cleanse -- delete control characters, then trim spaces (every value);
3. cast    -- each column to its contract type, bad text becoming NULL;
4. filter  -- drop rows whose key is NULL when the contract says so;
5. dedupe  -- keep one row per key: the first when ordered by the other columns in
              contract order, ascending, NULLs last.

Steps 1-4 compile to a single projection plus a filter.  Step 5 is one aggregation,
``min(struct(...))`` per key, rather than a window: the aggregate combines map-side, so
a hot key (the NULL key, say) is reduced before the shuffle instead of landing whole in
one task, and its result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contracts import Contract
from feedline.functions.casts import cast_to
from feedline.functions.text import cleanse, normalize_name_py


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name, by position.

    Raises when two names normalise alike, naming both, since Spark would only fail
    later with an ambiguous reference.
    """
    names = [normalize_name_py(n) for n in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def align(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Backfill absent contract columns as NULL text and project to contract order.

    Names match case-insensitively, so a ``Status`` column fills ``status`` instead of
    being replaced by NULL.
    """
    lower = {c.lower(): c for c in df.columns}
    cols = [F.col(f"`{lower[n.lower()]}`") if n.lower() in lower else F.lit(None).cast("string") for n in contract.names]
    return df.select(*keep, *[c.alias(n) for c, n in zip(cols, contract.names)])


def cleansed(value: Column) -> Column:
    """Cleanse any column as text (non-text columns come back as text)."""
    return cleanse(value.cast("string"))


def cleanse_and_cast(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Every contract column cleansed, then cast to its type.

    These are two projections, so that a cast which looks at its text more than once doesn't cleanse it again."""
    clean = df.select(*keep, *[cleansed(F.col(n)).alias(n) for n in contract.names])
    return clean.select(*keep, *[cast_to(F.col(n), t).alias(n) for n, t in contract.columns])


def cleanse_selected(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleanse the listed columns, or by default every string column; others pass."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not columns:
        return df
    return df.withColumns({c: cleansed(F.col(c)) for c in columns})


def drop_null_keys(df: DataFrame, contract: Contract) -> DataFrame:
    """Drop rows whose key is NULL when the contract says so; otherwise keep them."""
    if contract.drop_null_key:
        return df.where(F.col(contract.key).isNotNull())
    return df


def ordering_struct(columns: Sequence[str]) -> Column:
    """A struct whose natural order is: by each column ascending, NULLs last."""
    return F.struct(
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in columns]
    )


def keep_first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL is one group): the first by ``order``, NULLs last.

    Deterministic, so reruns and repartitioned inputs keep the same survivor.
    """
    best = df.groupBy(key).agg(F.min(ordering_struct(order)).alias("_first"))
    return best.select(key, *[F.col("_first").getField(c).getField("v").alias(c) for c in order])


def dedupe(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per contract key, the first by the other columns in contract order."""
    out = keep_first_per_key(df, contract.key, contract.non_key)
    return out.select(*contract.names)


def conform_typed(typed: DataFrame, contract: Contract) -> DataFrame:
    """Filter and dedupe records that are already cleansed and cast."""
    return dedupe(drop_null_keys(typed, contract), contract)


def conform(df: DataFrame, contract: Contract, normalize: bool = True) -> DataFrame:
    """Text DataFrame (any columns) -> silver rows of ``contract``."""
    if normalize:
        df = normalize_columns(df)
    return conform_typed(cleanse_and_cast(align(df, contract), contract), contract)
