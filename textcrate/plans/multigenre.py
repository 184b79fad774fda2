"""All genres of a film, learned also from compound labels such as ``comedy, drama``."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.functions import text as X
from textcrate.functions.keys import order_key
from textcrate.operators import models as MD
from textcrate.operators.labels import GENRE_SYNONYMS
from textcrate.operators.ranking import assign_segments, hash_bucket, split_two_way
from textcrate.plans import genre as G
from textcrate.session import job_dir, materialize, saved_table

PARALLEL_FITS = 4


def term(text: Column) -> Column:
    """Pattern of ``text`` where no letter or digit touches it."""
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])"), X.quoted(text), F.lit(r"(?![\p{L}\p{N}])"))


def genre_text(genre: Column) -> Column:
    """A genre as typed, in lower case and trimmed, with synonyms inside it merged."""
    out = X.strip(F.lower(genre))
    for typed, merged in GENRE_SYNONYMS.items():
        out = F.regexp_replace(out, term(F.lit(typed)), F.lit(merged))
    return out


def base_genres(texts: DataFrame, more_than: int) -> list[str]:
    """Genre texts of more than ``more_than`` plots that contain no other such
    text, sorted. There are fewer of them than plots / ``more_than``."""
    counts = texts.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    frequent = [r[0] for r in counts.where((F.col("n") > more_than) & ~F.col("genre").isin("unknown", "")).collect()]
    return sorted(g for g in frequent if not any(
        part != g and re.search(rf"(?<![^\W_]){re.escape(part)}(?![^\W_])", g) for part in frequent))


def multi_genre_classifier(spark: SparkSession, base_dir: str, more_than: int = 200, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """Test plots with all base ``genres`` that their genre text names, and those
    ``predicted`` from the plot alone; both sorted, and ``predicted`` may be empty.

    A fifth of the American and British plots with a base genre is for test; one
    classifier per genre learns from the others. The dataset with the genres of
    every plot goes to ``<out>/dataset``."""
    path = out_dir or job_dir(spark, "multi_genre_classifier")
    usable = F.col("origin").isin("American", "British") & F.col("genre").isNotNull()
    texts = materialize(G.plots(spark, base_dir, ["origin", "genre"], where=usable, short=True).select("plot_id", genre_text(F.col("genre")).alias("genre")))
    names = base_genres(texts, more_than)
    if not names:
        return spark.createDataFrame([], "plot_id long, genres array<string>, predicted array<string>")
    own = F.array_compact(F.array(*[F.when(F.regexp_like("genre", term(F.lit(n))), F.lit(n)) for n in names]))
    rows = materialize(texts.select("plot_id", own.alias("genres")).where(F.size("genres") > 0))
    keyed = rows.withColumn("_key", order_key("multi genre", seed, "plot_id"))
    split = assign_segments(keyed, ["_key", "plot_id"], hash_bucket("_key"), split_two_way(), "split").drop("_key")
    data = saved_table(G.with_plot_text(spark, base_dir, split, short=True).select("plot_id", "genres", "split", "plot"), f"{path}/dataset")

    words = Pipeline(stages=MD.text_classifier("plot", unit=True).getStages()[:-1]).fit(data.where("split = 'train'"))
    known = saved_table(words.transform(data).select("plot_id", "genres", "split", "features"), f"{path}/features")
    train, test = known.where("split = 'train'"), known.where("split = 'test'")

    def fit(k: int):
        target = train.withColumn("label", F.array_contains("genres", names[k]).cast("double"))
        return LogisticRegression(regParam=1e-3, maxIter=50, probabilityCol=f"p{k}", rawPredictionCol=f"r{k}", predictionCol=f"c{k}").fit(target)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        for model in pool.map(fit, range(len(names))):
            test = model.transform(test)
    found = [F.when(F.get(vector_to_array(f"p{k}"), F.lit(1)) >= 0.5, F.lit(n)) for k, n in enumerate(names)]
    return test.select("plot_id", "genres", F.array_compact(F.array(*found)).alias("predicted"))
