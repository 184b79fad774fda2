"""Word-level jobs over the plot corpus: normalise, tokenise, count, build
the vocabulary, encode 200-id sequences, plan and pad batches, and the
bounded-memory token and length summaries.

Normalising turns every run of non-ASCII characters into one space, lower-
cases, and turns each ASCII punctuation mark, digit, CR, tab and LF into a
space; tokens are the maximal runs of a-z.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.functions import text as X
from textcrate.functions.keys import order_key
from textcrate.operators import labels as L
from textcrate.operators import sketches as S
from textcrate.operators import vocab as V
from textcrate.operators.ranking import BUCKET_BITS, global_rank, hash_bucket
from textcrate.operators.scalars import with_scalars
from textcrate.plans.genre import genre_rows, plots, usable_plot_ids
from textcrate.session import materialize

SEQUENCE_LENGTH = 200
MIN_COUNT = 3

# DuckDB form of the normalisation and tokens, shared by the reference SQL below.
TOKENS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM film_plots),
norm AS (
  SELECT plot_id, regexp_replace(lower(regexp_replace(plot, '[^\x00-\x7F]+', ' ', 'g')),
                                 '[[:punct:]0-9\r\t\n]', ' ', 'g') AS normalized
  FROM d),
toks AS (SELECT plot_id, regexp_extract_all(normalized, '[a-z]+') AS t FROM norm),
tokens AS (
  SELECT plot_id, CAST(unnest(range(len(t))) AS INTEGER) AS position, unnest(t) AS token FROM toks)
"""


def normalize_plots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct plot: its normalised text."""
    return plots(spark, base_dir, ["plot"]).select("plot_id", X.normalize(F.col("plot")).alias("normalized"))


NORMALIZE_PLOTS_SQL = TOKENS_SQL + "SELECT plot_id, normalized FROM norm"


def plot_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of each distinct plot, with its 0-based position."""
    return V.token_rows(plots(spark, base_dir, ["plot"]), "plot", "plot_id").select(
        "plot_id", F.col("position").cast("int"), "token")


PLOT_TOKENS_SQL = TOKENS_SQL + "SELECT plot_id, position, token FROM tokens"


def corpus_token_counts(corpus: DataFrame) -> DataFrame:
    return V.text_token_counts(corpus, "plot", "plot_id")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences, documents and first occurrence of every token."""
    return corpus_token_counts(plots(spark, base_dir, ["plot"]))


TOKEN_COUNTS_SQL = TOKENS_SQL + """
SELECT token, count(*) AS n, count(DISTINCT plot_id) AS docs,
       min({'i': plot_id, 'p': position}).i AS first_plot_id,
       CAST(min({'i': plot_id, 'p': position}).p AS INTEGER) AS first_position
FROM tokens GROUP BY token
"""


def corpus_vocabulary(corpus: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    return V.build_vocabulary(corpus_token_counts(corpus), "plot_id", min_count)


def plot_vocabulary(spark: SparkSession, base_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """'' 0, UNK 1, then tokens seen at least ``min_count`` times numbered
    from 2 in order of first occurrence."""
    return corpus_vocabulary(plots(spark, base_dir, ["plot"]), min_count).select("token", "token_id", "n")


PLOT_VOCABULARY_SQL = TOKENS_SQL + """,
c AS (SELECT token, count(*) AS n, min({'i': plot_id, 'p': position}) AS f FROM tokens GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY f.i, f.p) + 1 AS INTEGER) AS token_id, n
FROM c WHERE n >= 3
UNION ALL SELECT '', 0, NULL UNION ALL SELECT 'UNK', 1, NULL
"""


def vocabulary_report(spark: SparkSession, base_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Token totals and what the minimum-count pruning removes, one row.

    The text is read once: an outer explode gives each empty plot one row
    with no token, so one count per token (the null token counting empty
    plots) yields every figure; the number of plots comes from the ids
    alone."""
    corpus = plots(spark, base_dir, ["plot"])
    per_token = corpus.select(F.explode_outer(X.tokens(F.col("plot"))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))
    word, kept = F.col("token").isNotNull(), F.col("token").isNotNull() & (F.col("n") >= min_count)
    stats = per_token.agg(
        F.coalesce(F.sum(F.when(word, F.col("n"))), F.lit(0)).cast("long").alias("tokens"),
        F.count_if(word).alias("distinct_before"),
        F.count_if(kept).alias("distinct_after"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).cast("long").alias("covered"),
        F.coalesce(F.sum(F.when(~word, F.col("n"))), F.lit(0)).cast("long").alias("empty_plots"))
    plot_count = plots(spark, base_dir, []).agg(F.count(F.lit(1)).alias("plots"))
    return with_scalars(stats, plot_count).select(
        "plots", "tokens", "distinct_before", "distinct_after", "covered", "empty_plots")


VOCABULARY_REPORT_SQL = TOKENS_SQL + """,
c AS (SELECT token, count(*) AS n FROM tokens GROUP BY token)
SELECT (SELECT count(*) FROM toks) AS plots,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(*) FROM c) AS distinct_before,
       (SELECT count(*) FROM c WHERE n >= 3) AS distinct_after,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM c WHERE n >= 3) AS covered,
       (SELECT count(*) FROM toks WHERE len(t) = 0) AS empty_plots
"""


def encode_plots(spark: SparkSession, base_dir: str, n: int = SEQUENCE_LENGTH,
                 min_count: int = MIN_COUNT) -> DataFrame:
    """Every distinct plot as ``n`` vocabulary ids plus its true length."""
    corpus = plots(spark, base_dir, ["plot"])
    vocab = corpus_vocabulary(corpus, min_count)
    return V.encode_sequences(corpus, "plot", "plot_id", vocab, n)


ENCODE_PLOTS_SQL = TOKENS_SQL + """,
c AS (SELECT token, count(*) AS n, min({'i': plot_id, 'p': position}) AS f FROM tokens GROUP BY token),
v AS (SELECT token, row_number() OVER (ORDER BY f.i, f.p) + 1 AS token_id FROM c WHERE n >= 3),
ids AS (
  SELECT t.plot_id, list(coalesce(v.token_id, 1) ORDER BY t.position) AS l
  FROM tokens t LEFT JOIN v USING (token) WHERE t.position < 200 GROUP BY t.plot_id)
SELECT d.plot_id,
       CAST(list_concat(coalesce(ids.l, []), list_transform(range(200 - len(coalesce(ids.l, []))), lambda x: 0))
            AS INTEGER[]) AS token_ids,
       CAST(len(coalesce(ids.l, [])) AS INTEGER) AS length
FROM toks d LEFT JOIN ids USING (plot_id)
"""


def training_batches(spark: SparkSession, base_dir: str, size: int = 16, epochs: int = 1,
                     seed: int = 42) -> DataFrame:
    """Per epoch, an independent random order of the usable plots cut into
    batches of ``size``; exact ranks per epoch, bucket by bucket."""
    ids = usable_plot_ids(spark, base_dir)
    per_epoch = ids.select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = per_epoch.withColumn("_key", order_key("batch", seed, "epoch", "plot_id"))
    ranked = global_rank(keyed, ["_key", "plot_id"], hash_bucket("_key", BUCKET_BITS), ["epoch"], "_rank")
    return ranked.select("plot_id", "epoch", F.floor((F.col("_rank") - 1) / size).cast("long").alias("batch_id"))


def pad_batches(spark: SparkSession, base_dir: str, size: int = 16, n: int = SEQUENCE_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Plots in ``plot_id`` order cut into batches of ``size``; each id list
    (first ``n`` ids, unpadded) right-padded with 0 to its batch's longest.

    Batches are numbered on the narrow, materialised list of plot ids, and
    the batch ids then meet the encoded sequences in one join, so the
    encoding is computed once."""
    corpus = plots(spark, base_dir, ["plot"])
    vocab = corpus_vocabulary(corpus, min_count)
    ids = V.encode_sequences(corpus, "plot", "plot_id", vocab, n, pad=False)
    order = materialize(plots(spark, base_dir, []))
    ranked = global_rank(V.quantile_bucket(order, "plot_id"), ["plot_id"], F.col("_qb"), rank_col="_rank")
    batches = ranked.select("plot_id", F.floor((F.col("_rank") - 1) / size).cast("long").alias("batch_id"))
    batched = ids.join(batches, "plot_id")
    return V.pad_to_batch_max(batched, "batch_id").select("plot_id", "batch_id", "length", "token_ids")


def sequence_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned genre label: token counts and how many plots a limit of
    140, 200 or 280 tokens would truncate."""
    c = genre_rows(spark, base_dir, [F.size(X.tokens(F.col("plot"))).alias("k")]).select("label", "k")
    return c.groupBy("label").agg(
        F.count(F.lit(1)).alias("plots"), F.avg("k").alias("mean_tokens"), F.max("k").cast("int").alias("max_tokens"),
        *[F.count_if(F.col("k") > lim).alias(f"over_{lim}") for lim in (140, 200, 280)])


SEQUENCE_LENGTH_PROFILE_SQL = r"""
WITH c AS (
  SELECT CASE genre WHEN 'sci-fi' THEN 'science fiction' WHEN 'romantic comedy' THEN 'romance' ELSE genre END AS label,
         len(regexp_extract_all(regexp_replace(lower(regexp_replace(plot, '[^\x00-\x7F]+', ' ', 'g')),
                                '[[:punct:]0-9\r\t\n]', ' ', 'g'), '[a-z]+')) AS k
  FROM (SELECT DISTINCT * FROM film_plots)
  WHERE origin IN ('American', 'British') AND genre IS NOT NULL AND genre <> 'unknown')
SELECT label, count(*) AS plots, avg(k) AS mean_tokens, CAST(max(k) AS INTEGER) AS max_tokens,
       count(*) FILTER (WHERE k > 140) AS over_140, count(*) FILTER (WHERE k > 200) AS over_200,
       count(*) FILTER (WHERE k > 280) AS over_280
FROM c GROUP BY label
"""


def approx_token_counts(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """The most frequent tokens and their occurrence counts (up to ``2k``)."""
    return S.heavy_hitters(V.token_rows(plots(spark, base_dir, ["plot"]), "plot", "plot_id"), "token", k)


def approx_distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact plots and estimated distinct tokens per cleaned genre label."""
    c = genre_rows(spark, base_dir, ["plot"]).select("plot_id", "label", "plot")
    sizes = L.class_counts(c, "label").withColumnRenamed("n", "plots")
    est = S.approx_distinct(V.token_rows(c, "plot", "plot_id", ["label"]), ["label"], "token",
                            out_col="distinct_tokens")
    return sizes.join(est, "label", "left").select(
        "label", "plots", F.coalesce("distinct_tokens", F.lit(0.0)).alias("distinct_tokens"))


def approx_plot_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact plots and approximate 50th, 90th and 99th percentile plot
    length per raw origin."""
    p = plots(spark, base_dir, ["origin", F.length("plot").alias("chars")])
    q = S.approx_quantiles(p, ["origin"], "chars", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("origin", F.col("n").alias("plots"), *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])
