"""Mix sources to target weights by repeating documents at random.

Every source gets a mean repetition rate: its wanted share of the corpus over
its present share. Each document is then repeated as often as a Poisson
variable with that mean says; the variable is read off a hash of the seed and
the document, so a rerun, or a task that runs twice, repeats it equally often.
Copies are spread and ordered by another hash, which shuffles them globally.

All work is DataFrame expressions; no row is sampled and no source is
gathered in one task. Defined cases: a null source is a source of its own; a
null or empty text counts as one character; repeated rows are
drawn alike; a source without a target weight is neither repeated nor thinned
on average (rate 1); an empty table gives an empty result; a document repeated
at a high rate gets the sum of several draws with smaller means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from koinonia.llm.common import free_name, written

# Up to this many sources their rates go to every task; beyond it Spark picks the join.
FEW_SOURCES = 10_000
# The largest mean of one draw.
MEAN_OF_A_DRAW = 64


def uniform(*keys: Column, seed: int) -> Column:
    """A number in (0, 1) from a hash of the seed and the keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") + 0.5) / float(2**53)


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... up to where it is 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def step(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(mean) - F.log(k.cast("double"))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(so_far["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda end: end["steps"])


def rates(docs: DataFrame, source: str = "source", text: str = "text", weights: dict[str, float] | None = None,
          smoothing: float = 0.7) -> DataFrame:
    """Each source's size in characters and mean repetition rate; the corpus keeps its total size.

    With ``weights`` (source to share, in any unit) the named sources divide
    among themselves what they hold together. Without, shares follow the sizes
    to the power ``smoothing``, which lifts small sources and lowers large ones.
    """
    chars = F.coalesce(F.greatest(F.char_length(F.col(text)), F.lit(1)), F.lit(1)).cast("double")
    sizes = docs.groupBy(F.col(source).alias("mixed_source")).agg(F.sum(chars).alias("size"))
    if weights:
        named = F.create_map(*[F.lit(x) for name, share in weights.items() for x in (name, float(share))])
        wanted = F.when(F.col("mixed_source").isNotNull(), named[F.col("mixed_source")])
    else:
        wanted = F.pow("size", F.lit(smoothing))
    sizes = sizes.withColumn("wanted", wanted)
    mixed = F.col("wanted").isNotNull()
    totals = sizes.where(mixed).agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    rate = F.when(mixed, F.col("wanted") / F.col("all_wanted") * F.col("all_size") / F.col("size")).otherwise(1.0)
    return sizes.crossJoin(F.broadcast(totals)).select("mixed_source", "size", rate.alias("rate"))


def mix(docs: DataFrame, key: list[str], source: str = "source", text: str = "text", weights: dict[str, float] | None = None,
        smoothing: float = 0.7, seed: int = 17, copy: str | None = None) -> DataFrame:
    """Repeat every document by its Poisson count and shuffle all copies.

    ``copy`` names a further column for the number of each copy, from 1.
    """
    if copy in docs.columns:
        raise ValueError(f"the documents have a column {copy} already")
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_OF_A_DRAW), F.lit(1)).cast("int")
    plan = F.struct(F.col("mixed_source").alias("source"), draws.alias("draws"), poisson_steps(F.col("rate") / draws).alias("steps"))
    name, number, place = (free_name(docs, wish) for wish in ("mixed_plan", "mixed_copy", "mixed_place"))
    plans = written(rates(docs, source, text, weights, smoothing).select(plan.alias(name)), "mixing-rates")
    if plans.count() <= FEW_SOURCES:
        plans = F.broadcast(plans)
    keys = [F.col(k) for k in key]
    drawn = lambda i: F.size(F.filter(F.col(name)["steps"], lambda step: step < uniform(*keys, i, seed=seed)))
    times = F.aggregate(F.sequence(F.lit(1), F.col(name)["draws"]), F.lit(0), lambda total, i: total + drawn(i))
    planned = docs.join(plans, F.col(source).eqNullSafe(F.col(name)["source"]), "left").withColumn(number, times).where(F.col(number) > 0)
    copies = planned.withColumn(number, F.explode(F.sequence(F.lit(1), F.col(number))))
    spread = copies.withColumn(place, F.xxhash64(F.lit(seed + 1), *keys, F.col(number))).repartition(place).sortWithinPartitions(place)
    return spread.select(*docs.columns, *([F.col(number).alias(copy)] if copy else []))
