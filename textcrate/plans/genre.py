"""Genre jobs: clean and merge genre labels, size and encode the classes,
balance them, and split plots exactly and reproducibly.

Each job reads ``film_plots`` from the folder it is given. Verbatim repeats
count once; origins must be exactly ``American`` or ``British``; a genre that
is null or exactly ``unknown`` is unusable, while ``Unknown`` and the empty
string stay; whole values ``sci-fi`` and ``romantic comedy`` are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.functions.keys import order_key
from textcrate.operators import labels as L
from textcrate.operators.ranking import BUCKET_BITS, assign_segments, global_rank, hash_bucket, split_three_way
from textcrate.session import job_dir, materialize
from textcrate.sources.tables import distinct_plots, read_table, write_table, written_part

# Unicode white space or byte-order marks only (or nothing at all).
BLANK_TEXT = r"(?U)^[\s\x{FEFF}]*$"


def raw_plots(spark: SparkSession, base_dir: str, short: bool = False) -> DataFrame:
    """Plot records as received; with ``short``, also those of the short plot
    corpus whose id the main one lacks."""
    films = read_table(spark, base_dir, "film_plots")
    if not short:
        return films
    known = films.select("plot_id").distinct()
    return films.unionByName(read_table(spark, base_dir, "short_plots").join(known, "plot_id", "left_anti"))


def plots(spark: SparkSession, base_dir: str, cols=None, where: Column | None = None, short: bool = False) -> DataFrame:
    """Distinct plot records of ``base_dir`` (``plot_id`` plus ``cols``, all
    columns by default), keeping rows that satisfy ``where``. The filter is
    applied before de-duplication, so it is pushed into the Parquet scan."""
    raw = raw_plots(spark, base_dir, short)
    if where is not None:
        raw = raw.where(where)
    return distinct_plots(raw, cols)


def genre_usable() -> Column:
    """Origin exactly one of the genre origins; genre present and not a sentinel."""
    return (F.col("origin").isin(list(L.GENRE_ORIGINS)) & F.col("genre").isNotNull()
            & ~F.col("genre").isin(list(L.GENRE_SENTINELS)))


def is_blank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")).rlike(BLANK_TEXT)


def genre_rows(spark: SparkSession, base_dir: str, cols=(), short: bool = False) -> DataFrame:
    """Distinct usable genre plots with ``origin``, merged ``label`` and
    ``cols``; the origin and genre filters run in the scan."""
    p = plots(spark, base_dir, ["origin", "genre", *cols], where=genre_usable(), short=short)
    return p.withColumn("label", L.merge_labels(F.col("genre"), L.GENRE_SYNONYMS))


def clean_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept plot: plot_id, origin, merged label and plot text."""
    return genre_rows(spark, base_dir, ["plot"]).select("plot_id", "origin", "label", "plot")


CLEAN_GENRES_SQL = """
SELECT plot_id, origin,
       CASE genre WHEN 'sci-fi' THEN 'science fiction' WHEN 'romantic comedy' THEN 'romance'
                  ELSE genre END AS label,
       plot
FROM (SELECT DISTINCT * FROM film_plots)
WHERE origin IN ('American', 'British') AND genre IS NOT NULL AND genre <> 'unknown'
"""


def genre_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plots per cleaned label and the label's share of all kept plots."""
    return L.class_counts(genre_rows(spark, base_dir), "label", share=True)


GENRE_CLASS_COUNTS_SQL = f"""
WITH c AS ({CLEAN_GENRES_SQL})
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY label
"""


def frequent_label_dictionary(cleaned: DataFrame, more_than: int) -> DataFrame:
    counts = materialize(L.class_counts(cleaned, "label").where(F.col("n") > more_than))
    return L.label_dictionary(counts, "label")


def genre_label_dictionary(spark: SparkSession, base_dir: str, more_than: int = 200) -> DataFrame:
    """Frequent labels numbered from 0 in byte order, with their counts."""
    d = frequent_label_dictionary(genre_rows(spark, base_dir), more_than)
    return d.select("label", "label_id", "n")


GENRE_LABEL_DICTIONARY_SQL = f"""
WITH c AS ({CLEAN_GENRES_SQL}), n AS (SELECT label, count(*) AS n FROM c GROUP BY label HAVING count(*) > 200)
SELECT label, CAST(row_number() OVER (ORDER BY CAST(label AS BLOB)) - 1 AS INTEGER) AS label_id, n FROM n
"""


def cap_per_genre(spark: SparkSession, base_dir: str, cap: int = 100, seed: int = 42) -> DataFrame:
    """At most ``cap`` random plots per cleaned label; smaller labels whole."""
    c = materialize(genre_rows(spark, base_dir).select("plot_id", "label"))
    return L.cap_per_class(c, "label", cap, "plot_id", seed)


def stratified_genre_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """80/20 train/test split of the cleaned plots keeping label shares."""
    c = materialize(genre_rows(spark, base_dir).select("plot_id", "label"))
    return L.stratified_split(c, "label", "plot_id", seed).select("plot_id", "label", "split")


def balanced_genre_rows(cleaned: DataFrame, more_than: int = 200, cap: int = 100,
                        seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Frequent, capped and label-encoded ``(plot_id, label, label_id)`` rows
    of cleaned genre rows, plus the dictionary.

    Only ids and labels take part: the cleaned rows are materialised once
    (the counts, the dictionary and the cap all read them), and the capped
    rows are materialised for the split that follows. Text is attached
    afterwards by ``with_plot_text``."""
    cleaned = materialize(cleaned.select("plot_id", "label"))
    dictionary = frequent_label_dictionary(cleaned, more_than)
    frequent = L.encode_labels(cleaned, dictionary)
    capped = materialize(L.cap_per_class(frequent, "label", cap, "plot_id", seed))
    return capped, dictionary


def with_plot_text(spark: SparkSession, base_dir: str, rows: DataFrame, short: bool = False) -> DataFrame:
    """Attach the plot text to chosen plots. The chosen ids meet the corpus
    before its de-duplicating shuffle, so only their text ever moves; the
    join strategy is left to adaptive execution (a broadcast of the ids when
    they are few)."""
    raw = raw_plots(spark, base_dir, short).select("plot_id", "plot")
    return raw.join(rows, "plot_id").dropDuplicates(["plot_id"])


def genre_dataset(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100,
                  seed: int = 42, out_dir: str | None = None, short: bool = False) -> DataFrame:
    """Balanced, encoded genre dataset with a stratified 80/20 split, written
    as a Parquet table and read back (which also cuts the lineage)."""
    rows, _ = balanced_genre_rows(genre_rows(spark, base_dir, short=short), more_than, cap, seed)
    split = L.stratified_split(rows, "label", "plot_id", seed)
    out = with_plot_text(spark, base_dir, split, short).select(
        "plot_id", "plot", "label", F.col("label_id").cast("int"), "split")
    path = out_dir or job_dir(spark, "genre_dataset")
    return write_table(out, path, ["split"])


def transformer_genre_dataset(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 400,
                              seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Text, label and 80/20 split for fine-tuning a transformer on genres of
    both plot corpora; larger classes than the sequence models use."""
    return genre_dataset(spark, base_dir, more_than, cap, seed, out_dir, short=True).select(
        "plot_id", F.col("plot").alias("text"), "label", "label_id", "split")


def usable_plots(corpus: DataFrame) -> DataFrame:
    """Distinct plots whose text is not empty or white space only."""
    return corpus.where(~is_blank(F.col("plot")))


def usable_plot_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of distinct plots whose text is not blank; the text never leaves
    the scan stage."""
    return plots(spark, base_dir, [], where=~is_blank(F.col("plot")))


def random_split(df: DataFrame, id_col: str, seed: int = 42, test: float = 0.2,
                 valid: float = 0.2, salt: str = "split", out_col: str = "split") -> DataFrame:
    """Exact, unstratified 64/16/20 (by default) split on a hash order."""
    keyed = df.withColumn("_key", order_key(salt, seed, id_col))
    out = assign_segments(keyed, ["_key", id_col], hash_bucket("_key", BUCKET_BITS),
                          split_three_way(test, valid), out_col)
    return out.drop("_key")


def random_split_plots(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each usable distinct plot in exactly one of train, valid and test."""
    return random_split(materialize(usable_plot_ids(spark, base_dir)), "plot_id", seed)


def shuffle_positions(df: DataFrame, id_col: str, seed: int, salt: str = "shuffle",
                      out_col: str = "position") -> DataFrame:
    """A uniformly random permutation 0..N-1 of the rows, exact and
    reproducible, ranked bucket by bucket."""
    keyed = df.withColumn("_key", order_key(salt, seed, id_col))
    ranked = global_rank(keyed, ["_key", id_col], hash_bucket("_key", BUCKET_BITS), rank_col="_rank")
    return ranked.withColumn(out_col, F.col("_rank") - 1).drop("_rank", "_key")


def shuffle_plots(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return shuffle_positions(materialize(plots(spark, base_dir, [])), "plot_id", seed)


def origin_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw origin: plots, missing genres, missing casts, long plots and
    the longest plot, to see what each cleaning filter removes."""
    p = plots(spark, base_dir, ["origin", "genre", "cast_list", F.length("plot").alias("chars")])
    n = F.col("chars")
    return p.groupBy("origin").agg(
        F.count(F.lit(1)).alias("plots"),
        F.count_if(F.col("genre").isNull() | F.col("genre").isin("", "unknown")).alias("genre_missing"),
        F.count_if(F.col("cast_list").isNull() | F.col("cast_list").isin("", "Unknown")).alias("cast_missing"),
        F.count_if(n > 1000).alias("long_plots"),
        F.max(n).cast("int").alias("max_chars"),
    )


ORIGIN_GENRE_PROFILE_SQL = """
SELECT origin, count(*) AS plots,
       count(*) FILTER (WHERE genre IS NULL OR genre IN ('', 'unknown')) AS genre_missing,
       count(*) FILTER (WHERE cast_list IS NULL OR cast_list IN ('', 'Unknown')) AS cast_missing,
       count(*) FILTER (WHERE length(plot) > 1000) AS long_plots,
       CAST(max(length(plot)) AS INTEGER) AS max_chars
FROM (SELECT DISTINCT * FROM film_plots) GROUP BY origin
"""


def load_plots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean corpus table: declared schema, verbatim repeats once, blank plots
    quarantined (with a reason) under ``<out>/table=quarantine``, the rest
    written unchanged under ``<out>/table=plots``.

    Both parts come from one de-duplicating pass and one write partitioned by
    ``table``, so the corpus is scanned and shuffled once."""
    corpus = plots(spark, base_dir)
    path = out_dir or job_dir(spark, "load_plots")
    blank = is_blank(F.col("plot"))
    tagged = corpus.select("*", F.when(blank, F.lit("blank plot")).alias("reason"),
                           F.when(blank, F.lit("quarantine")).otherwise(F.lit("plots")).alias("table"))
    tagged.write.mode("errorifexists").partitionBy("table").parquet(path)
    return written_part(spark, path, corpus.schema, "plots")


LOAD_PLOTS_SQL = r"""
SELECT * FROM (SELECT DISTINCT * FROM film_plots)
WHERE NOT regexp_full_match(coalesce(plot, ''), '[\s\x{FEFF}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
"""
