"""Cast jobs: credited names as class labels for plot chunks.

Names come from each distinct plot's ``cast_list`` (null, ``Unknown`` and
empty lists dropped): split on commas, strip, split a piece on the first of
' and ', ' & ' or CRLF it contains, strip again, keep names longer than three
characters. The ten most mentioned names are the classes; each mention of one
whose plot is longer than 1,000 characters gives that many whole 1,000-char
chunks, optionally masked, then split 64/16/20 and written as headerless
``label_id,text`` files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.functions import text as X
from textcrate.operators import entities as E
from textcrate.operators.scalars import with_scalars
from textcrate.plans.genre import plots, random_split
from textcrate.session import job_dir, materialize
from textcrate.sources.split_files import write_label_text
from textcrate.sources.tables import read_table, write_table

CHUNK_SIZE = 1000


def cast_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(plot_id, cast_list)`` of plots with a cast; the sentinel
    filter runs in the scan and no other column is read."""
    return plots(spark, base_dir, ["cast_list"], where=E.has_cast())


def mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.explode_entities(cast_lists(spark, base_dir))


def cast_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per credited name: plot_id, position, entity."""
    return mentions(spark, base_dir).select("plot_id", F.col("position").cast("int"), "entity")


def cast_mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions, distinct plots and first mention per name."""
    return E.entity_counts(mentions(spark, base_dir))


def top_of(spark: SparkSession, base_dir: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Mentions and the ``k`` top names. The top names (``k`` rows) are
    computed once and held locally, so the mentions they are joined back to
    are not counted a second time."""
    m = mentions(spark, base_dir)
    return m, materialize(E.top_entities(E.entity_counts(m), k))


def top_cast(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned names with their rank as ``label_id``."""
    _, top = top_of(spark, base_dir, k)
    return top.select("entity", "n", "label_id")


def top_cast_plots(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every mention of a top name, with the plot text. Mentions meet the
    corpus before repeats are dropped, so only the text of their plots moves."""
    m, top = top_of(spark, base_dir, k)
    texts = read_table(spark, base_dir, "film_plots").select("plot_id", "plot")
    rows = E.entity_documents(m, top, texts).dropDuplicates(["plot_id", "position"])
    return rows.select("plot_id", F.col("position").cast("int"), "entity", "label_id", "plot")


def top_cast_length_stats(spark: SparkSession, base_dir: str, k: int = 10,
                          size: int = CHUNK_SIZE) -> DataFrame:
    """Per top name and overall (entity null): mentions, longest plot, long
    mentions and the chunks they give. Only plot lengths are joined, never
    the text."""
    m, top = top_of(spark, base_dir, k)
    lengths = plots(spark, base_dir, [F.length("plot").alias("chars")])
    rows = E.entity_documents(m, top, lengths)
    return rows.rollup("entity").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.max("chars").cast("int").alias("max_chars"),
        F.count_if(F.col("chars") > size).alias("long_mentions"),
        F.sum(F.when(F.col("chars") > size, F.floor(F.col("chars") / size)).otherwise(0)).cast("long").alias("chunks"),
    )


def plot_chunks(spark: SparkSession, base_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Consecutive ``size``-character chunks of every plot longer than ``size``."""
    return E.chunk_rows(plots(spark, base_dir, ["plot"], where=F.length("plot") > size), "plot", size).select(
        "plot_id", F.col("chunk_no").cast("int"), "text")


def top_cast_chunk_keys(spark: SparkSession, base_dir: str, k: int = 10, size: int = CHUNK_SIZE) -> DataFrame:
    """One narrow row per chunk of a plot for each mention of a top name:
    ``plot_id, position, entity, label_id, chunk_no, example_id``.

    Chunk numbers come from plot lengths alone, so no text is read here. The
    keys are materialised because the splits that follow read them twice."""
    m, top = top_of(spark, base_dir, k)
    lengths = plots(spark, base_dir, [F.length("plot").alias("chars")], where=F.length("plot") > size)
    rows = E.entity_documents(m, top, lengths)
    last = (F.floor(F.col("chars") / F.lit(size)) - 1).cast("int")
    keys = rows.select("plot_id", "position", "entity", "label_id",
                       F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    return materialize(keys.withColumn("example_id", F.concat_ws(":", "plot_id", "position", "chunk_no")))


def with_chunk_text(spark: SparkSession, base_dir: str, keys: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Add ``text``, the chunk ``chunk_no`` of each key's plot. The keys meet the
    corpus before repeats are dropped, so only their chunks move afterwards."""
    docs = read_table(spark, base_dir, "film_plots").where(F.length("plot") > size).select("plot_id", "plot")
    chunks = keys.join(docs, "plot_id").withColumn("text", X.chunk(F.col("plot"), F.col("chunk_no"), size))
    return chunks.drop("plot").dropDuplicates(["example_id"])


def top_cast_chunks(spark: SparkSession, base_dir: str, k: int = 10, size: int = CHUNK_SIZE) -> DataFrame:
    """One row per chunk of a plot for each mention of a top name."""
    return with_chunk_text(spark, base_dir, top_cast_chunk_keys(spark, base_dir, k, size), size)


def mask_chunks_whole_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-name chunks with the row's own name masked as whole words."""
    chunks = top_cast_chunks(spark, base_dir, k)
    masked = E.mask_entity(chunks, "text", "entity", mode="word")
    return masked.select("plot_id", F.col("position").cast("int"), F.col("chunk_no").cast("int"),
                         "entity", "text")


def cast_filter_report(spark: SparkSession, base_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Corpus and name counts before and after each cleaning step, one row."""
    raw = read_table(spark, base_dir, "film_plots").select("plot_id")
    corpus = materialize(plots(spark, base_dir, ["cast_list", F.length("plot").alias("chars")]))
    with_cast = E.with_cast(corpus)
    pieces = with_cast.select(F.explode(X.all_name_pieces(F.col("cast_list"))).alias("name"))
    names = pieces.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    name_stats = names.agg(F.count(F.lit(1)).alias("names_before"),
                           F.count_if(F.length("name") > 3).alias("names_after"),
                           F.sum(F.when(F.length("name") > 3, F.col("n")).otherwise(0)).cast("long").alias("mentions_after"))
    plot_stats = corpus.agg(
        F.count(F.lit(1)).alias("plots"),
        F.count_if(F.col("cast_list").isNotNull() & ~F.col("cast_list").isin(list(E.CAST_SENTINELS))).alias("plots_with_cast"),
        F.count_if(F.col("cast_list").isNotNull() & ~F.col("cast_list").isin(list(E.CAST_SENTINELS))
                   & (F.col("chars") > size)).alias("long_plots_with_cast"))
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    out = with_scalars(with_scalars(read, plot_stats), name_stats)
    return out.select("rows_read", "plots", "plots_with_cast", "names_before", "names_after",
                      "mentions_after", "long_plots_with_cast")


def _write_dataset(spark: SparkSession, ds: DataFrame, job: str, kind: str, out_dir: str | None) -> DataFrame:
    path = out_dir or job_dir(spark, job)
    table = write_table(ds, f"{path}/{kind}/table", ["split"])
    write_label_text(table, f"{path}/{kind}/files")
    return table


def cast_dataset(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 42,
                 out_dir: str | None = None) -> DataFrame:
    """Unmasked top-name chunks split 64/16/20; the table and the headerless
    ``label_id,text`` files per split are written under ``unmasked/``."""
    split = random_split(top_cast_chunk_keys(spark, base_dir, k), "example_id", seed)
    ds = with_chunk_text(spark, base_dir, split).select(
        "example_id", "plot_id", "entity", F.col("label_id").cast("int"), F.col("chunk_no").cast("int"),
        "text", "split")
    t = _write_dataset(spark, ds, "cast_dataset", "unmasked", out_dir)
    return t.select("example_id", "plot_id", "entity", "label_id", "chunk_no", "text", "split")


def cast_dataset_masked(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """As :func:`cast_dataset`, with each chunk's own name masked by the
    original substring rule, written under ``masked/``."""
    split = random_split(top_cast_chunk_keys(spark, base_dir, k), "example_id", seed)
    masked = E.mask_entity(with_chunk_text(spark, base_dir, split), "text", "entity", mode="substring")
    ds = masked.select(
        "example_id", "plot_id", "entity", F.col("label_id").cast("int"), "text", "split")
    t = _write_dataset(spark, ds, "cast_dataset", "masked", out_dir)
    return t.select("example_id", "plot_id", "entity", "label_id", "text", "split")


def cast_dataset_by_plot(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Top-name chunks split by whole plots, so no plot spans two splits."""
    keys = top_cast_chunk_keys(spark, base_dir, k)
    plot_split = random_split(materialize(keys.select("plot_id").distinct()), "plot_id", seed)
    chunks = with_chunk_text(spark, base_dir, keys.join(plot_split, "plot_id"))
    return chunks.select(
        "example_id", "plot_id", F.col("label_id").cast("int"), "text", "split")


#: A letter, digit or underscore of any script.
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def _neighbours(words: Column) -> Column:
    """Every two words that follow each other, joined by a space."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def search_keys(names: DataFrame) -> DataFrame:
    """(entity, ``_key``): two neighbouring words of each name, or its only word, or
    its first character if it has none. Of a name's pairs, the one that fewest names
    share is taken, so that a text with a common name does not meet all names that
    start with it."""
    own = _words(F.col("entity"))
    parts = F.when(F.size(own) > 1, _neighbours(own)).when(F.size(own) == 1, own).otherwise(F.array(F.substring("entity", 1, 1)))
    keys = names.select("entity", F.explode(F.array_distinct(parts)).alias("_key"))
    shared = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_names"))
    return keys.join(shared, "_key").groupBy("entity").agg(F.min_by("_key", F.struct("_names", "_key")).alias("_key"))


def names_in_texts(names: DataFrame, texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every place in ``texts`` (id, text) where one of ``names`` (entity) stands
    as written, with no letter, digit or underscore next to it: id, entity, the
    number ``n`` of such places, overlapping ones too, and ``first_at``, the
    characters before the first.

    Neighbouring words of a name stand side by side in each text that holds it.
    Names meet texts by them (see :func:`search_keys`), so both may be of any
    number, and only the texts so found are searched. Names and ids must be unique."""
    keyed = materialize(search_keys(names))
    words = F.col("_words")
    marks = F.regexp_extract_all(F.col(text_col), F.lit(r"[^\p{L}\p{N}_\s]"), 0)  # for names without a word
    keys = F.explode(F.array_distinct(F.concat(_neighbours(words), words, marks))).alias("_key")
    met = texts.select(id_col, text_col, _words(F.col(text_col)).alias("_words")).select(id_col, keys).join(keyed, "_key")
    found = (met.groupBy(id_col).agg(F.collect_list("entity").alias("_names")).join(texts.select(id_col, text_col), id_col)
             .select(id_col, text_col, F.explode("_names").alias("entity")))
    name = X.quoted(F.col("entity"))
    after = F.lit(f"(?!{WORD_CHARACTER})")
    start = F.concat(F.lit(f"(?<!{WORD_CHARACTER})(?="), name, after, F.lit(")"))
    whole = F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), name, after)
    return (found.withColumn("n", F.regexp_count(text_col, start).cast("long")).where("n > 0")
            .select(id_col, "entity", "n", F.length(F.split(text_col, whole, 2)[0]).alias("first_at")))


def cast_names_in_plots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credited name of the corpus wherever a plot's text mentions it, and
    whether that plot credits the name."""
    credits = materialize(mentions(spark, base_dir).select("plot_id", "entity").distinct())
    found = names_in_texts(credits.select("entity").distinct(), plots(spark, base_dir, ["plot"]), "plot_id", "plot")
    return found.join(credits.withColumn("credited", F.lit(True)), ["plot_id", "entity"], "left").select(
        "plot_id", "entity", "n", "first_at", F.coalesce("credited", F.lit(False)).alias("credited"))


def approx_cast_counts(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The most mentioned names with their mention counts (up to ``2k``)."""
    from textcrate.operators.sketches import heavy_hitters

    return heavy_hitters(mentions(spark, base_dir), "entity", k)


# Reference SQL (DuckDB) for the exact cast jobs. ``MENTIONS_SQL`` defines the
# shared CTEs: distinct plots, plots with a cast, and one row per kept name.
WHITE_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MENTIONS_SQL = rf"""
WITH d AS (SELECT DISTINCT * FROM film_plots),
wc AS (SELECT * FROM d WHERE cast_list IS NOT NULL AND cast_list NOT IN ('Unknown', '')),
pieces AS (
  SELECT plot_id, unnest(range(len(p))) AS i, unnest(p) AS piece
  FROM (SELECT plot_id, string_split(cast_list, ',') AS p FROM wc)),
stripped AS (
  SELECT plot_id, i, regexp_replace(piece, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS s FROM pieces),
parts AS (
  SELECT plot_id, i,
         CASE WHEN contains(s, ' and ') THEN string_split(s, ' and ')
              WHEN contains(s, ' & ') THEN string_split(s, ' & ')
              WHEN contains(s, chr(13) || chr(10)) THEN string_split(s, chr(13) || chr(10))
              ELSE [s] END AS l
  FROM stripped),
names AS (
  SELECT plot_id, i, j, regexp_replace(raw, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS entity
  FROM (SELECT plot_id, i, unnest(range(len(l))) AS j, unnest(l) AS raw FROM parts)),
mentions AS (
  SELECT plot_id, CAST(row_number() OVER (PARTITION BY plot_id ORDER BY i, j) - 1 AS INTEGER) AS position, entity
  FROM names WHERE length(entity) > 3),
counts AS (
  SELECT entity, count(*) AS n, count(DISTINCT plot_id) AS plots,
         min({{'i': plot_id, 'p': position}}) AS f FROM mentions GROUP BY entity),
top AS (
  SELECT entity, n, CAST(row_number() OVER (ORDER BY n DESC, f.i, f.p) - 1 AS INTEGER) AS label_id
  FROM counts ORDER BY n DESC, f.i, f.p LIMIT 10)
"""

CAST_MENTIONS_SQL = MENTIONS_SQL + "SELECT plot_id, position, entity FROM mentions"

CAST_MENTION_COUNTS_SQL = MENTIONS_SQL + """
SELECT entity, n, plots, f.i AS first_plot_id, CAST(f.p AS INTEGER) AS first_position FROM counts
"""

TOP_CAST_SQL = MENTIONS_SQL + "SELECT entity, n, label_id FROM top"

TOP_CAST_PLOTS_SQL = MENTIONS_SQL + """
SELECT m.plot_id, m.position, m.entity, t.label_id, d.plot
FROM mentions m JOIN top t USING (entity) JOIN d USING (plot_id)
"""

TOP_CAST_LENGTH_STATS_SQL = MENTIONS_SQL + """
SELECT m.entity, count(*) AS mentions, CAST(max(length(d.plot)) AS INTEGER) AS max_chars,
       count(*) FILTER (WHERE length(d.plot) > 1000) AS long_mentions,
       CAST(sum(CASE WHEN length(d.plot) > 1000 THEN floor(length(d.plot) / 1000) ELSE 0 END) AS BIGINT) AS chunks
FROM mentions m JOIN top t USING (entity) JOIN d USING (plot_id)
GROUP BY ROLLUP (m.entity)
"""

PLOT_CHUNKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM film_plots WHERE length(plot) > 1000),
c AS (SELECT plot_id, plot, CAST(unnest(range(CAST(floor(length(plot) / 1000) AS BIGINT))) AS INTEGER) AS chunk_no FROM d)
SELECT plot_id, chunk_no, substring(plot, chunk_no * 1000 + 1, 1000) AS text FROM c
"""

CAST_FILTER_REPORT_SQL = MENTIONS_SQL.replace("WHERE length(entity) > 3", "") + """
SELECT (SELECT count(*) FROM film_plots) AS rows_read,
       (SELECT count(*) FROM d) AS plots,
       (SELECT count(*) FROM wc) AS plots_with_cast,
       (SELECT count(DISTINCT entity) FROM names) AS names_before,
       (SELECT count(DISTINCT entity) FROM names WHERE length(entity) > 3) AS names_after,
       (SELECT count(*) FROM names WHERE length(entity) > 3) AS mentions_after,
       (SELECT count(*) FROM wc WHERE length(plot) > 1000) AS long_plots_with_cast
"""
