"""Classifier jobs: sequence datasets, configuration sweeps, repeated final
runs, bag-of-words classifiers, histories and corpus-wide scoring.

The sequence configurations (embedding size, hidden size, batch size) are
fitted as multilayer perceptrons over mean-pooled word vectors of each
text's first 200 ids: the pretrained vectors of the matching width where a
file has them, seeded noise elsewhere. Rounds are warm-started fits, so
learning curves and the patience stop rule apply between rounds. Independent
fits (grid cells, repeated runs) are submitted from a small thread pool so
their Spark jobs share the cluster.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textcrate.functions import scores as SC
from textcrate.functions import text as X
from textcrate.operators import grouped as GR
from textcrate.operators import metrics as M
from textcrate.operators import models as MD
from textcrate.operators import networks as N
from textcrate.operators import vocab as V
from textcrate.plans import cast as C
from textcrate.plans import genre as G
from textcrate.plans.logs import GRID_BATCH, GRID_EMBEDDING
from textcrate.plans.splitfiles import parsed_lines
from textcrate.plans.vectors import accepted_vectors, align_vectors, pool_documents
from textcrate.session import built_table, finished_folders, job_dir, materialize, saved_table
from textcrate.sources.tables import write_table

SEQUENCE_LENGTH = 200
ROUNDS = 50
PATIENCE = 10
PARALLEL_FITS = 4
CURVE_SCHEMA = T.StructType([
    T.StructField("embedding_dim", T.IntegerType()), T.StructField("hidden_dim", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
])


# --- sequence datasets -------------------------------------------------------

def genre_sequence_rows(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100,
                        seed: int = 42, n: int = SEQUENCE_LENGTH, short: bool = True) -> tuple[DataFrame, DataFrame]:
    """Balanced genre rows encoded with a vocabulary over those rows, split
    64/16/20 at random. Returns (rows with plot text, vocabulary)."""
    rows, _ = G.balanced_genre_rows(G.genre_rows(spark, base_dir, short=short), more_than, cap, seed)
    rows = materialize(G.with_plot_text(spark, base_dir, rows, short).select("plot_id", "plot", F.col("label_id").cast("int")))
    vocab = V.build_vocabulary(V.text_token_counts(rows, "plot", "plot_id"), "plot_id")
    enc = V.encode_sequences(rows, "plot", "plot_id", vocab, n)
    split = G.random_split(rows.select("plot_id", "label_id"), "plot_id", seed)
    return split.join(enc, "plot_id"), vocab


def genre_sequence_dataset(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100,
                           seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Balanced genre plots as 200-id sequences with a 64/16/20 split; the
    vocabulary is written as a table beside the dataset."""
    ds, vocab = genre_sequence_rows(spark, base_dir, more_than, cap, seed, short=False)
    path = out_dir or job_dir(spark, "genre_sequence_dataset")
    saved_table(vocab, f"{path}/vocabulary")
    out = ds.select("plot_id", "label_id", "token_ids", "length", "split")
    return saved_table(out, f"{path}/dataset")


def masked_study_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = parsed_lines(spark, base_dir, single_digit=True).where(F.col("masked") & F.col("reason").isNull())
    return lines.select("line_id", "study", "split", "label_id", "text")


def first_study(lines: DataFrame) -> str | None:
    r = lines.agg(F.min("study")).first()
    return r[0] if r else None


def cast_study_sequences(spark: SparkSession, base_dir: str, study: str, n: int = SEQUENCE_LENGTH):
    """One study's valid masked lines encoded with its train vocabulary."""
    lines = masked_study_lines(spark, base_dir).where(F.col("study") == study).drop("study")
    vocab = V.build_vocabulary(V.text_token_counts(lines.where(F.col("split") == "train"), "text", "line_id"), "line_id")
    enc = V.encode_sequences(lines, "text", "line_id", vocab, n)
    return lines.select("line_id", "split", "label_id").join(enc, "line_id"), vocab


# --- pooled features ------------------------------------------------------------

def pooled_features(spark: SparkSession, base_dir: str, encoded: DataFrame, vocab: DataFrame, id_col: str,
                    dim: int, seed: int, path: str) -> DataFrame:
    """Mean word vector (width ``dim``) per row as an MLlib vector, written
    as a table so every round and run reads it instead of its lineage."""
    vectors = accepted_vectors(spark, base_dir).where(F.col("vector_file") == f"vectors_{dim}d")
    aligned = align_vectors(vocab, vectors, dim, seed)
    pooled = pool_documents(encoded, aligned, id_col, dim)
    feats = encoded.select(id_col, "label_id", "split").join(pooled.select(id_col, "vector"), id_col)
    return standardized(saved_table(feats, path), id_col)


def standardized(table: DataFrame, id_col: str) -> DataFrame:
    """MLlib vectors scaled to zero mean and unit variance with statistics of
    the train rows only (a JVM aggregate); cached for the rounds that follow."""
    raw = table.select(id_col, "label_id", "split", array_to_vector("vector").alias("raw"))
    train = raw.where(F.col("split") == "train")
    if MD.is_empty(train):
        return raw.withColumnRenamed("raw", "features").cache()
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    return scaler.transform(raw).drop("raw").cache()


def _classes(df: DataFrame) -> int:
    r = df.agg(F.max("label_id")).first()[0]
    return int(r) + 1 if r is not None else 0


# --- sweeps -------------------------------------------------------------------------

def sweep(features_for, classes: int, path: str, seed: int = 42, rounds: int = ROUNDS,
          patience: int = PATIENCE) -> None:
    """Fit every grid cell not yet finished under ``path`` and append its
    curve (one folder per cell), so a stopped sweep resumes where it left."""
    spark = SparkSession.getActiveSession()
    done = set()
    for r in _read_curves(spark, path).select("embedding_dim", "batch_size").distinct().collect():
        done.add((r[0], r[1]))

    def run(cell):
        dim, batch = cell
        feats = features_for(dim)
        train, valid = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "valid")
        if MD.is_empty(train) or MD.is_empty(valid):
            return
        hidden = dim // 2

        def make(w):
            est = MD.mlp(dim, hidden, classes, batch, seed)
            return est.setInitialWeights(w) if w is not None else est

        _, hist = MD.fit_rounds(make, train, valid, rounds, patience, "valid")
        rows = [(dim, hidden, batch, s, r, loss, acc) for r, s, loss, acc in hist]
        saved_table(spark.createDataFrame(rows, CURVE_SCHEMA), f"{path}/curves/{dim}x{batch}")

    todo = [(d, b) for d in GRID_EMBEDDING for b in GRID_BATCH if (d, b) not in done]
    for dim in sorted({d for d, _ in todo}):
        features_for(dim)
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        list(pool.map(run, todo))


def _read_curves(spark: SparkSession, path: str) -> DataFrame:
    done = finished_folders(spark, f"{path}/curves/*")
    if done:
        return spark.read.schema(CURVE_SCHEMA).parquet(*done)
    return spark.createDataFrame([], CURVE_SCHEMA)


def _feature_cache(spark, base_dir, encoded, vocab, id_col, seed, path):
    cache = {}

    def get(dim):
        if dim not in cache:
            cache[dim] = pooled_features(spark, base_dir, encoded, vocab, id_col, dim, seed, f"{path}/features_{dim}")
        return cache[dim]
    return get


def genre_lstm_sweep(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100, seed: int = 42,
                     out_dir: str | None = None) -> DataFrame:
    """Per grid cell, train/valid loss and accuracy per epoch on the genre
    sequences; curves are written per cell and a rerun skips finished cells."""
    path = out_dir or job_dir(spark, "genre_lstm_sweep")
    ds, vocab = genre_sequence_rows(spark, base_dir, more_than, cap, seed)
    encoded = saved_table(ds.select("plot_id", "label_id", "split", "token_ids", "length"), f"{path}/encoded")
    vocab = saved_table(vocab, f"{path}/vocabulary")
    classes = _classes(encoded)
    if classes:
        sweep(_feature_cache(spark, base_dir, encoded, vocab, "plot_id", seed, path), classes, path, seed)
    return _read_curves(spark, path)


def cast_lstm_sweep(spark: SparkSession, base_dir: str, study: str | None = None, seed: int = 42,
                    out_dir: str | None = None) -> DataFrame:
    """The grid on one study's masked cast lines (the smallest study id when
    none is given), with per-epoch train and valid metrics."""
    path = out_dir or job_dir(spark, "cast_lstm_sweep")
    study = study or first_study(masked_study_lines(spark, base_dir))
    if study is None:
        return _read_curves(spark, path).withColumn("study", F.lit(None).cast("string"))
    ds, vocab = cast_study_sequences(spark, base_dir, study)
    encoded = saved_table(ds, f"{path}/encoded")
    vocab = saved_table(vocab, f"{path}/vocabulary")
    sweep(_feature_cache(spark, base_dir, encoded, vocab, "line_id", seed, path), 10, path, seed)
    curves = _read_curves(spark, path)
    return curves.select(F.lit(study).alias("study"), *curves.columns)


# --- final runs -----------------------------------------------------------------------

def final_runs(feats: DataFrame, path: str, dim: int, hidden: int, batch: int, classes: int, runs: int = 10,
               seed: int = 42, rounds: int = ROUNDS, patience: int = PATIENCE) -> DataFrame:
    """``runs`` fresh fits on train plus valid (each row once), stopping on
    training accuracy, each predicting every test row. Returns
    ``run_id, label_id, prediction`` rows. Each run's rows are written under
    ``path`` as it finishes, so a rerun fits only the runs that are missing."""
    spark = feats.sparkSession
    fit_rows = feats.where(F.col("split").isin("train", "valid"))
    test = feats.where(F.col("split") == "test")

    def run(i):
        def make(w):
            est = MD.mlp(dim, hidden, classes, batch, seed + i)
            return est.setInitialWeights(w) if w is not None else est
        model, _ = MD.fit_rounds(make, fit_rows, None, rounds, patience, "train")
        return model.transform(test).select(F.lit(i).alias("run_id"), "label_id",
                                            F.col("_mllib_prediction").cast("int").alias("prediction"))

    if MD.is_empty(fit_rows) or MD.is_empty(test):
        return spark.createDataFrame([], "run_id int, label_id int, prediction int")
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(lambda i: built_table(spark, f"{path}/runs/{i}", lambda: run(i)), range(1, runs + 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_cells(preds: DataFrame, by: list[str], classes: int) -> DataFrame:
    keys = preds.select(*by).distinct().withColumn("k", F.lit(classes))
    cells = M.confusion_cells(preds, by, keys)
    acc = preds.groupBy(*by).agg(F.avg((F.col("label_id") == F.col("prediction")).cast("double")).alias("accuracy"))
    return cells.join(acc, by)


def genre_lstm_final_runs(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100,
                          seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Ten fits of 50/25/16 on train plus valid genre sequences; per run
    every confusion cell with its count, share and the run's accuracy.
    Per-run accuracy and the pooled matrix are written as tables."""
    path = out_dir or job_dir(spark, "genre_lstm_final_runs")
    ds, vocab = genre_sequence_rows(spark, base_dir, more_than, cap, seed)
    encoded = saved_table(ds.select("plot_id", "label_id", "split", "token_ids", "length"), f"{path}/encoded")
    classes = _classes(encoded)
    schema = "run_id int, label_id int, prediction int, n bigint, share double, accuracy double"
    if not classes:
        return spark.createDataFrame([], schema)
    feats = pooled_features(spark, base_dir, encoded, saved_table(vocab, f"{path}/vocabulary"), "plot_id", 50,
                            seed, f"{path}/features_50")
    preds = saved_table(final_runs(feats, path, 50, 25, 16, classes, seed=seed), f"{path}/predictions")
    cells = _run_cells(preds, ["run_id"], classes)
    out = saved_table(cells.select("run_id", "label_id", "prediction", "n", "share", "accuracy"), f"{path}/cells")
    saved_table(out.select("run_id", "accuracy").distinct(), f"{path}/run_accuracy")
    saved_table(M.confusion_cells(preds.withColumn("pool", F.lit(1)), ["pool"], spark.range(1).select(
        F.lit(1).alias("pool"), F.lit(classes).alias("k"))).drop("pool"), f"{path}/pooled_confusion")
    return out


def cast_lstm_final_runs(spark: SparkSession, base_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Ten fits of 200/100/32 per study on train plus valid masked lines;
    per study and run every 10 x 10 confusion cell with its count and the
    run's accuracy. Per-run accuracy and pooled matrices are written.

    All studies are fitted together (see :mod:`textcrate.operators.grouped`), so
    more studies do not take more Spark jobs."""
    path = out_dir or job_dir(spark, "cast_lstm_final_runs")
    dim, network = 200, N.Perceptron(200, 100, 10)
    lines = saved_table(masked_study_lines(spark, base_dir), f"{path}/lines")
    counts = V.text_token_counts(lines.where(F.col("split") == "train"), "text", "line_id", ["study"])
    vocab = saved_table(V.build_vocabulary(counts, "line_id", groups=["study"]), f"{path}/vocabulary")
    encoded = V.encode_sequences(lines, "text", "line_id", vocab, SEQUENCE_LENGTH, ["study"])
    encoded = saved_table(lines.drop("text").join(encoded, ["study", "line_id"]), f"{path}/encoded")

    vectors = accepted_vectors(spark, base_dir).where(F.col("vector_file") == f"vectors_{dim}d")
    aligned = align_vectors(vocab.select("token", "token_id").dropDuplicates(["token"]), vectors, dim, seed).select("token", "vector")
    unknown = align_vectors(V.reserved_rows(spark).where(F.col("token") == V.UNK), vectors, dim, seed).first()["vector"]
    words = vocab.where("token_id >= 2").select("study", "token", "token_id").join(aligned, "token")
    feats = saved_table(GR.mean_vectors(encoded, words, unknown, "study", "line_id"), f"{path}/features_{dim}")

    test = F.col("split") == "test"
    models = saved_table(GR.fit_networks(feats.where(~test), network, "study", "line_id", 10, 32, ROUNDS, PATIENCE, seed), f"{path}/models")
    preds = saved_table(GR.predict_networks(feats.where(test), models, network, "study", "line_id"), f"{path}/predictions")
    cells = _run_cells(preds, ["study", "run_id"], 10)
    out = saved_table(cells.select("study", "run_id", "label_id", "prediction", "n", "accuracy"), f"{path}/cells")
    saved_table(out.select("study", "run_id", "accuracy").distinct(), f"{path}/run_accuracy")
    saved_table(out.groupBy("study", "label_id", "prediction").agg(F.sum("n").alias("n")), f"{path}/pooled_confusion")
    return out


# --- bag-of-words classifiers -----------------------------------------------------------

def fit_genre_classifier(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Fit on the genre dataset's train plots, save the model, reload it and
    predict the test plots: scores per class and the predicted id."""
    path = out_dir or job_dir(spark, "fit_genre_classifier")
    ds = G.genre_dataset(spark, base_dir, more_than, cap, seed, f"{path}/dataset", short=True)
    train, test = ds.where(F.col("split") == "train"), ds.where(F.col("split") == "test")
    schema = "plot_id bigint, label_id int, prediction int, scores array<double>"
    if MD.is_empty(train):
        return spark.createDataFrame([], schema)
    MD.text_classifier("plot").fit(train).save(f"{path}/model")
    model = PipelineModel.load(f"{path}/model")
    return MD.predict(model, test, ["plot_id", "label_id"]).select("plot_id", "label_id", "prediction", "scores")


def fit_cast_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One model per study fitted on its masked train lines, its penalty chosen
    on the valid lines (saved under ``model/study=<s>``), predicting its test
    lines.

    All studies are fitted together (see :mod:`textcrate.operators.grouped`), so
    more studies do not take more Spark jobs."""
    path = out_dir or job_dir(spark, "fit_cast_classifier")
    lines = write_table(masked_study_lines(spark, base_dir), f"{path}/lines")
    terms = materialize(GR.weighted_terms(lines, "study", "line_id"))
    model = write_table(GR.tuned_text_classifiers(lines, terms, "study", "line_id").repartition("study"), f"{path}/model", ["study"])
    test = F.col("split") == "test"
    scored = GR.score_terms(terms.where(test), model, "study", "line_id", 10)
    # A study without train lines has learned nothing: every class is as likely.
    found = lines.where(test).join(scored, ["study", "line_id"], "left").withColumn(
        "scores", F.coalesce("scores", F.array_repeat(F.lit(0.1).cast("double"), 10)))
    return found.select("study", "line_id", "label_id", SC.argmax(F.col("scores")).alias("prediction"), "scores")


def predict_genres(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100, seed: int = 42,
                   out_dir: str | None = None) -> DataFrame:
    """Score every distinct plot with the classifier fitted on the genre
    dataset's train rows; decode the prediction with the label dictionary."""
    path = out_dir or job_dir(spark, "predict_genres")
    corpus = G.plots(spark, base_dir, [F.coalesce("plot", F.lit("")).alias("plot")], short=True)
    ds = G.genre_dataset(spark, base_dir, more_than, cap, seed, f"{path}/dataset", short=True)
    train = ds.where(F.col("split") == "train")
    if MD.is_empty(train):
        return corpus.select("plot_id", F.array().cast("array<double>").alias("scores"),
                             F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("string").alias("label"))
    model = MD.fit_many_classes(train, "plot")
    model.save(f"{path}/model")
    dictionary = ds.select("label", "label_id").distinct()
    scored = MD.predict(model, corpus, ["plot_id"])
    from textcrate.operators.labels import decode_labels
    return decode_labels(scored, dictionary).select("plot_id", "scores", "prediction", "label")


def predict_main_actor(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 42, size: int = C.CHUNK_SIZE,
                       out_dir: str | None = None) -> DataFrame:
    """Guess which of the ``k`` most credited names each film stars, from its
    plot. The classifier learns from the train chunks of the cast dataset and is
    saved under ``<out>/model``. It scores whole chunks of long plots and short
    plots whole; ``scores`` are the mean probabilities of a plot's chunks, and
    ``credited`` says whether its cast holds the predicted name. Blank plots are
    left out."""
    path = out_dir or job_dir(spark, "predict_main_actor")
    chunks = C.cast_dataset(spark, base_dir, k, seed, f"{path}/dataset")
    train = chunks.where(F.col("split") == "train")
    if MD.is_empty(train):
        return spark.createDataFrame([], "plot_id bigint, chunks int, scores array<double>, prediction int, "
                                         "entity string, credited boolean")
    names = materialize(C.top_cast(spark, base_dir, k).select("label_id", "entity"))
    MD.tuned_text_classifier(train, chunks.where(F.col("split") == "valid")).save(f"{path}/model")
    model = PipelineModel.load(f"{path}/model")
    corpus = G.plots(spark, base_dir, ["plot", "cast_list"], where=~G.is_blank(F.col("plot")))
    last = F.greatest(F.floor(F.length("plot") / F.lit(size)) - 1, F.lit(0)).cast("int")
    pieces = (corpus.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last)))
              .select("plot_id", "cast_list", X.chunk(F.col("plot"), F.col("chunk_no"), size).alias("text")))
    pooled = model.transform(pieces).groupBy("plot_id").agg(
        F.count(F.lit(1)).cast("int").alias("chunks"), F.max("cast_list").alias("cast_list"),
        vector_to_array(Summarizer.mean(F.col("prob"))).alias("scores"))
    missing = F.array_repeat(F.lit(0.0), F.lit(names.count()) - F.size("scores"))
    scored = pooled.withColumn("scores", F.concat("scores", missing)).withColumn("prediction", SC.argmax(F.col("scores")))
    named = scored.join(F.broadcast(names), F.col("prediction") == F.col("label_id"))
    credited = F.coalesce(F.array_contains(X.split_names(F.col("cast_list")), F.col("entity")), F.lit(False))
    return named.select("plot_id", "chunks", "scores", "prediction", "entity", credited.alias("credited"))


# --- round-by-round history ---------------------------------------------------------------

def fit_with_history(spark: SparkSession, base_dir: str, more_than: int = 200, cap: int = 100, seed: int = 42,
                     rounds: int = ROUNDS, patience: int = PATIENCE, out_dir: str | None = None) -> DataFrame:
    """Train 50/25/16 on the genre sequences round by round, recording train
    and valid loss and accuracy after each round and stopping by the
    patience rule on valid accuracy. Each round's metrics and weights are
    written as it finishes; rerunning with the same ``out_dir`` resumes
    after the last written round."""
    path = out_dir or job_dir(spark, "fit_with_history")
    schema = T.StructType([T.StructField("round", T.IntegerType()), T.StructField("split", T.StringType()),
                           T.StructField("loss", T.DoubleType()), T.StructField("accuracy", T.DoubleType())])
    ds, vocab = genre_sequence_rows(spark, base_dir, more_than, cap, seed)
    encoded = saved_table(ds.select("plot_id", "label_id", "split", "token_ids", "length"), f"{path}/encoded")
    vocab = saved_table(vocab, f"{path}/vocabulary")
    classes = _classes(encoded)
    if not classes:
        return spark.createDataFrame([], schema)
    feats = pooled_features(spark, base_dir, encoded, vocab, "plot_id", 50, seed, f"{path}/features_50")
    train, valid = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "valid")
    kept = T.StructType([*schema.fields, T.StructField("weights", T.StringType())])

    def history() -> DataFrame:
        done = finished_folders(spark, f"{path}/rounds/*")
        return spark.read.schema(kept).parquet(*done) if done else spark.createDataFrame([], kept)

    hist = history().drop("weights").collect()
    saved = history().orderBy(F.desc("round")).first()
    start = saved["round"] + 1 if saved else 0
    weights = json.loads(saved["weights"]) if saved else None
    best, best_at, stopped = None, None, False
    for r in sorted({h["round"] for h in hist}):
        acc = next(h["accuracy"] for h in hist if h["round"] == r and h["split"] == "valid")
        if best is None or acc > best:
            best, best_at = acc, r
        elif acc < best and r - best_at >= patience:
            stopped = True
    for r in range(start, rounds if not stopped else start):
        est = MD.mlp(50, 25, classes, 16, seed)
        if weights is not None:
            est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights.toArray().tolist()
        m = MD.round_metrics(model, {"train": train, "valid": valid})
        rows = [(r, s, float(v[0]), float(v[1]), json.dumps(weights)) for s, v in m.items()]
        saved_table(spark.createDataFrame(rows, kept).coalesce(1), f"{path}/rounds/{r}")
        acc = m["valid"][1]
        if best is None or acc > best:
            best, best_at = acc, r
        elif acc < best and r - best_at >= patience:
            break
    return history().select("round", "split", "loss", "accuracy")
