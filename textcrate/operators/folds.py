"""Folds that keep groups of rows together and every label evenly spread."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcrate.functions.keys import order_key
from textcrate.operators.ranking import global_rank, hash_bucket
from textcrate.session import materialize


def place_leftovers(profiles: dict[str, tuple[dict[int, int], int]], folds: int) -> list[tuple[str, int, list[int]]]:
    """For each profile (rows per label, number of groups): how many groups every
    fold gets, and the folds of the fewer than ``folds`` groups left over. Those
    with most labels and rows are placed first, each where its labels are rarest."""
    held: list[Counter] = [Counter() for _ in range(folds)]
    out = []
    for name, (rows, groups) in sorted(profiles.items(), key=lambda p: (-len(p[1][0]), -sum(p[1][0].values()), p[0])):
        rarest = sorted(range(folds), key=lambda f: (sum(n * held[f][label] for label, n in rows.items()), held[f].total(), f))
        extra = rarest[:groups % folds]
        for fold in extra:
            held[fold].update(rows)
        out.append((name, groups // folds, extra))
    return out


def deal_folds(rows: DataFrame, group_col: str, label_col: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """(group, ``fold``) for the groups of ``rows``, so that each label has about
    as many rows in every fold.

    Groups with the same number of rows of each label are alike: they are dealt
    out in turn, in random order, by rank. Only the profiles of groups, of which
    there are few, pass through the driver."""
    counts = rows.groupBy(group_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    profile = F.to_json(F.sort_array(F.collect_list(F.struct(F.col(label_col).alias("label"), "n"))))
    groups = materialize(counts.groupBy(group_col).agg(profile.alias("profile")))
    items = F.from_json("profile", "array<struct<label int, n int>>").alias("items")
    found = {r["profile"]: ({i["label"]: i["n"] for i in r["items"]}, r["groups"])
             for r in groups.groupBy("profile").agg(F.count(F.lit(1)).alias("groups")).select("profile", "groups", items).collect()}
    plan = groups.sparkSession.createDataFrame(place_leftovers(found, folds), "profile string, turns long, extra array<int>")
    keyed = groups.withColumn("_key", order_key("fold", seed, group_col))
    ranked = global_rank(keyed, ["_key", group_col], hash_bucket("_key"), ["profile"], "_rank").join(plan, "profile")
    rank = F.col("_rank") - 1
    fold = F.when(rank < folds * F.col("turns"), rank % folds).otherwise(F.get("extra", (rank - folds * F.col("turns")).cast("int")))
    return ranked.select(group_col, fold.cast("int").alias("fold"))
