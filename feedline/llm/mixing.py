"""Mix sources to target weights, over a tree of domains, languages and sources.

A token budget flows down the tree by weight.  A node that cannot use its share (its documents,
repeated up to ``max_epochs`` times, hold fewer tokens) passes the rest to its siblings, and only
what all of them cannot use goes back up to the siblings of their parent.  Each leaf then takes
whole epochs of its documents and, of the last epoch, a prefix in a seeded random order.

Null levels are a group of their own, texts that are null or without words hold no tokens and
are never selected, repeated rows count as often as they occur, and an empty table gives an
empty mixture.  Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedline.sources.landed import read_table
from feedline.sources.tables import shared_dir

MAX_LEAVES = 1_000_000
ORDER_BITS = 62
FINE_BITS = 20

CRAWL_SOURCES = ("src0",)
#: Share of each child below its parent; a child that is not named has weight 1.
CORPUS_WEIGHTS = {
    ("crawl",): 0.3, ("curated",): 0.7,
    ("crawl", "en"): 5.0, ("crawl", "de"): 2.0, ("crawl", "fr"): 2.0, ("crawl", "es"): 2.0,
    ("curated", "en"): 5.0, ("curated", "de"): 2.0, ("curated", "fr"): 2.0, ("curated", "es"): 2.0,
}


def token_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def allot(capacity: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for each leaf: ``capacity`` maps a leaf's path to the most it can use.

    Among siblings, those whose weighted share exceeds their capacity are filled first and the
    rest is shared again; a subtree's capacity is the sum of its leaves', so a shortage is met by
    the nearest relatives."""
    if budget <= 0 or not capacity:
        return dict.fromkeys(capacity, 0.0)
    if () in capacity:
        return {(): min(budget, capacity[()])}
    children: dict = {}
    for path, tokens in capacity.items():
        children.setdefault(path[0], {})[path[1:]] = tokens
    room = {name: sum(leaves.values()) for name, leaves in children.items()}
    weight = {name: max(0.0, weights.get((name,), 1.0)) for name in children}
    given = dict.fromkeys(children, 0.0)
    open_names = [name for name in children if weight[name] > 0]
    left = min(budget, sum(room[name] for name in open_names))
    while open_names:
        total = sum(weight[name] for name in open_names)
        full = [name for name in open_names if left * weight[name] / total >= room[name]]
        if not full:
            given |= {name: left * weight[name] / total for name in open_names}
            break
        for name in full:
            given[name] = room[name]
            left -= room[name]
        open_names = [name for name in open_names if name not in full]
    out = {}
    for name, leaves in children.items():
        below = {path[1:]: w for path, w in weights.items() if len(path) > 1 and path[0] == name}
        out |= {(name, *path): tokens for path, tokens in allot(leaves, below, given[name]).items()}
    return out


def mix(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple, float],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Select documents so that the leaves named by ``levels`` meet their weights.

    The budget is ``budget_share`` of the tokens of ``docs``.  Returns the columns of ``docs``,
    ``mix_tokens`` and ``mix_epoch``; a document taken in several epochs has a row for each.
    A leaf's selection stays within its tokens and misses them by less than one document.
    Only one total per leaf is gathered, for at most a million leaves.  Texts without words are never taken, and
    an empty table gives an empty one.  Columns of ``docs`` named as the two new ones are replaced."""
    spark = docs.sparkSession
    names = [f"mix_level_{i}" for i in range(len(levels))]
    given = {f"given_{i}": c for i, c in enumerate(docs.columns) if c not in ("mix_tokens", "mix_epoch")}
    counted = docs.select(
        *(F.col(c).alias(name) for name, c in given.items()),
        *(F.coalesce(level.cast("string"), F.lit("")).alias(name) for name, level in zip(names, levels, strict=True)),
        token_count(F.col("text")).alias("mix_tokens"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - ORDER_BITS).alias("mix_order"),
    ).where("mix_tokens > 0")
    shared_dir(spark)
    sizes = counted.select(*names, "mix_order", "mix_tokens").checkpoint()
    totals = sizes.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")).take(MAX_LEAVES + 1)
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves: group the sources")
    tokens = {tuple(row[:-1]): row[-1] for row in totals}
    shares = allot({path: n * max_epochs for path, n in tokens.items()}, weights, budget_share * sum(tokens.values()))
    plan = [(*path, int(shares[path] // n), int(shares[path] % n)) for path, n in tokens.items()]
    leaves = spark.createDataFrame(plan, ", ".join(f"{name} string" for name in names) + ", epochs int, rest long")

    prefix = leaf_prefix(sizes.join(leaves.where("rest > 0").drop("epochs"), names), names)
    in_last = F.col("mix_order") < F.coalesce("mix_cut", F.lit(0))
    epochs = F.sequence(F.lit(0), F.col("mix_epochs") - 1 + in_last.cast("int"))
    return (
        counted.join(leaves.join(prefix, names, "left").withColumnRenamed("epochs", "mix_epochs"), names)
        .where((F.col("mix_epochs") > 0) | in_last)
        .withColumn("mix_epoch", F.explode(epochs))
        .select(*(F.col(name).alias(c) for name, c in given.items()), "mix_tokens", "mix_epoch")
    )


def leaf_prefix(rows: DataFrame, names: list[str]) -> DataFrame:
    """Where each leaf's last epoch ends: ``mix_cut``, the first ``mix_order`` it can't take.

    The order's range is cut into a million bins, summed before any running total; only the rows
    of the bin in which a leaf's tokens run out are put in order one by one."""
    coarse = F.shiftright("mix_order", ORDER_BITS - FINE_BITS // 2)
    fine = F.shiftright("mix_order", ORDER_BITS - FINE_BITS)

    def ends(binned: DataFrame, keys: list[str]) -> DataFrame:
        running = F.sum("tokens").over(W.partitionBy(*keys).orderBy("bin"))
        over = binned.withColumn("upto", running).where("upto > rest")
        return over.groupBy(*keys).agg(
            F.min_by(F.struct("bin", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest")), "bin").alias("end")
        ).select(*keys, "end.*")

    def summed(part: DataFrame, column: Column) -> DataFrame:
        return part.groupBy(*names, "rest", column.alias("bin")).agg(F.sum("mix_tokens").alias("tokens"))

    found = ends(summed(rows, coarse), names)
    for column, width in ((fine, FINE_BITS), (F.col("mix_order"), ORDER_BITS)):
        parent = coarse if width == FINE_BITS else fine
        inside = rows.drop("rest").withColumn("bin", parent).join(found, [*names, "bin"]).drop("bin")
        found = ends(summed(inside, column), names)
    return found.select(*names, F.col("bin").alias("mix_cut"))


def corpus_domain() -> Column:
    """The domain of a document: crawled or curated, by its source."""
    return F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")


def mix_corpus(docs: DataFrame) -> DataFrame:
    """The corpus mixture: domains, languages and sources by ``CORPUS_WEIGHTS``."""
    return mix(docs, [corpus_domain(), F.col("lang"), F.col("source")], CORPUS_WEIGHTS)


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the corpus mixture takes, in which epoch, and their tokens."""
    mixed = mix_corpus(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "mix_epoch", "mix_tokens", "lang", "source")
