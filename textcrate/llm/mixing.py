"""Mix documents to target token shares of sources, languages and topics.

Iterative proportional fitting scales the token weights of the (source,
language, topic) cells to one marginal after the other until all hold. The
weights add up to a budget, and no cell gives more tokens than it has, so a
tiny cell is kept whole and does not decide how much of the others stays. The
ratio of fitted to original weight is a sampling probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import load
from textcrate.operators.scalars import with_scalars
from textcrate.session import materialize

DIMENSIONS = ("source", "lang", "topic")

#: Wording that decides a document's topic; the first that occurs wins.
TOPICS = {"legal": ("licensed under", "all rights reserved", "license", "copyright"),
          "web": ("http://", "https://", "www.", "cookie", "@"), "tables": (" | ",)}


def topic_of(text: Column | str) -> Column:
    """Topic of a text by the wording in TOPICS, else ``prose``; a null text is prose."""
    low = F.lower(F.col(text) if isinstance(text, str) else text)
    found = [(topic, reduce(Column.__or__, [F.contains(low, F.lit(m)) for m in marks])) for topic, marks in TOPICS.items()]
    return F.coalesce(*[F.when(hit, F.lit(topic)) for topic, hit in found], F.lit("prose"))


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares (value, share) proportional to each value's own tokens to
    a power: 1 keeps the shares, 0 makes them equal."""
    totals = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("aim"))
    everything = totals.agg(F.sum("aim").alias("all"))
    return with_scalars(totals, everything).select("value", (F.col("aim") / F.col("all")).alias("share"))


def attainable(cells: DataFrame, dimension: str, target: DataFrame, budget: float) -> DataFrame:
    """Tokens (value, aim) that each value of ``dimension`` is to give to
    ``budget`` by its target (value, share). Values that have fewer give all,
    and the others make up for them in proportion to their shares."""
    own = cells.groupBy(F.col(dimension).alias("_own")).agg(F.sum("tokens").alias("has"))
    both = materialize(own.join(target, F.col("_own").eqNullSafe(F.col("value")), "left")
                       .select(F.col("_own").alias("value"), "has", F.coalesce("share", F.lit(0.0)).alias("share")))
    level, higher = 0.0, budget
    while higher > level * (1 + 1e-9):
        level = higher
        whole = F.col("share") * level >= F.col("has")
        given, left = both.agg(F.sum(F.when(whole, F.col("has"))), F.sum(F.when(~whole, F.col("share")))).first()
        higher = (budget - (given or 0)) / left if left else level
    return both.select("value", F.least("has", F.col("share") * level).alias("aim"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, tolerance: float = 1e-3,
         max_rounds: int = 40) -> DataFrame:
    """``cells`` (the dimensions, ``tokens``) with the sampling ``probability``
    that keeps a share ``keep`` of all tokens and gives each dimension's values
    their target shares (value, share) of it, as far as they have the tokens.

    Cells and targets may be of any number. Each round scales to every
    dimension in turn; rounds end when the shares before scaling are within
    ``tolerance`` of the targets. Targets of several dimensions can contradict
    each other, as when some sources have one language only. Then the errors
    stop shrinking, and from there on a value's factor is held back the more,
    the further it is from 1 (a power GIVE of it), which settles between the
    targets and the cells' own shares. No probability is below LEAST times
    ``keep``."""
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    aims = {name: attainable(cells, name, target, budget) for name, target in targets.items()}
    level, power, last = keep, 1.0, float("inf")

    def probability() -> Column:
        ratio = reduce(Column.__mul__, [F.col(f"_by_{name}") for name in aims], F.lit(level))
        return F.least(F.greatest(ratio, F.lit(LEAST * keep)), F.lit(1.0))

    fitted = cells.select("*", *[F.lit(1.0).alias(f"_by_{name}") for name in aims])
    for _ in range(max_rounds):
        fitted = fitted.withColumn("_was", probability())
        for name, aim in aims.items():
            own = fitted.groupBy(name).agg(F.sum(F.col("tokens") * probability()).alias("_sum"), F.max(f"_by_{name}").alias("_by"))
            factor = F.pow(F.col("_by") * F.col("aim") / F.nullif("_sum", F.lit(0.0)), F.lit(power))
            scale = own.join(aim, F.col(name).eqNullSafe(F.col("value"))).select(
                F.col(name).alias("_name"), F.coalesce(factor, F.lit(1.0)).alias(f"_by_{name}"),
                F.abs(F.col("_sum") - F.col("aim")).alias(f"_off_{name}"))
            fitted = fitted.drop(f"_by_{name}").join(scale, F.col(name).eqNullSafe(F.col("_name"))).drop("_name")
        fitted = materialize(fitted)
        off, moved, given = fitted.agg(F.max(F.greatest(*[f"_off_{name}" for name in aims])), F.max(F.abs(probability() - F.col("_was"))),
                                       F.sum(F.col("tokens") * probability())).first()
        fitted = fitted.drop("_was", *[f"_off_{name}" for name in aims])
        if not given or off <= tolerance * budget or (power < 1 and moved <= 5 * tolerance):
            break
        level *= budget / given
        if off > 0.9 * last:
            power = GIVE
        last = off
    return fitted.withColumn("probability", probability()).select(*cells.columns, "probability")


#: Power of a value's factor where targets contradict each other: 1 insists on the targets, 0 ignores them.
GIVE = 0.8

#: Smallest sampling probability of a cell, as a share of that of an even sample.
LEAST = 0.1

#: Share of all tokens that a mix keeps at least.
KEEP = 0.5


def with_probability(docs: DataFrame, powers: dict[str, float], tokens: Column | None = None,
                     keep: float = KEEP) -> DataFrame:
    """``docs`` (text, source, lang) with ``topic``, ``tokens`` and the sampling
    ``probability`` that gives its cell the fitted share of tokens.

    ``powers`` tempers the target shares of each dimension. The sample is to
    hold a share ``keep`` of all tokens. Cells too small for their share are
    kept whole; where there are none, all probabilities grow until the most
    wanted cell is whole. Null sources and languages are values like any other.
    Texts without tokens do not change a share; their probability is that of
    their cell, or 1."""
    tokens = tokens if tokens is not None else F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4)
    sized = docs.withColumn("topic", topic_of("text")).withColumn("tokens", tokens.cast("long"))
    cells = materialize(sized.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    fitted = rake(cells, {d: tempered(cells, d, p) for d, p in powers.items()}, keep)
    ratio = fitted.where("tokens > 0").select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS],
                                              F.col("probability").alias("_ratio"))
    most = ratio.agg(F.max("_ratio")).first()[0] or 1.0
    same = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS])
    return (sized.join(ratio, same, "left")
            .withColumn("probability", F.least(F.coalesce(F.col("_ratio") / most, F.lit(1.0)), F.lit(1.0)))
            .drop("_ratio", *[f"_{d}" for d in DIMENSIONS]))


def drawn(probability: Column | str = "probability", seed: int = 17) -> Column:
    """Whether a document is in the sample: a hash of its id against its
    probability, so reruns and repeated rows agree."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) < F.col(probability) * (1 << 40)


#: Half-way to equal sources, nearly the own shares of languages and topics.
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.9}


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability of every document, and whether it is in the mix."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    return with_probability(docs, POWERS).drop("text").withColumn("sampled", drawn())


def sample_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents drawn for the mix."""
    plain = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("_row"))
    return with_probability(plain, POWERS).where(drawn()).select("_row.*")
