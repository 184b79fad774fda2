"""Links between similar items, without a row for every pair.

Items that share a bucket are candidates, and every two candidates are compared
once. That happens in blocks of bounded size, one at a time: a group of any size
takes many tasks but no large one. A comparison returns one row per item (how
many others it links to, and one item that it is connected with), so rows grow
with the items, not with the pairs. Only links that were found join items into
components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcrate.session import materialize

#: Most items, and most payload, that one side of a comparison holds on average.
BLOCK_ITEMS, BLOCK_SIZE = 800, 250_000


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    the smallest node that links reach.

    Each round points all neighbours of a node to their smallest one, first
    the larger neighbours, then the smaller (alternating star contraction), so
    that chains shorten by half or more. Every round is a written table."""
    both = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    stars, mark = materialize(both), None
    for _ in range(max_rounds):
        around = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = materialize(around.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least")))
        large = materialize(around.join(least, "node").where("to > node")
                            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = materialize(large.groupBy("node").agg(F.min("to").alias("least")))
        small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = materialize(small.unionByName(least.withColumnRenamed("least", "to")).distinct())
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select("node", F.col("to").alias("component")).unionByName(
        stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def candidate_units(items: DataFrame) -> DataFrame:
    """Where to compare the items (key, buckets) that share a bucket with another
    key: ``node``, a 64-bit hash of the key, and ``units``, sorted hashes.

    Chains of shared buckets form groups. A group whose items mostly share
    several buckets is one unit. In a group that only chance meetings hold
    together, each bucket is a unit, as that takes fewer comparisons."""
    spread = items.select(F.xxhash64("key").alias("node"), F.explode("buckets").alias("bucket")).distinct()
    own = Window.partitionBy("bucket")
    met = materialize(spread.withColumns({"least": F.min("node").over(own), "most": F.max("node").over(own),
                                          "n": F.count(F.lit(1)).over(own)}).where("least < most").drop("most"))
    groups = materialize(connected_components(met.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    by_bucket = (met.where("node = least").join(groups, "node").groupBy("component")
                 .agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs")))
    loose = (groups.groupBy("component").agg(F.count(F.lit(1)).cast("double").alias("n")).join(by_bucket, "component")
             .where("pairs < n * n").select("component"))
    loose = materialize(groups.join(loose, "component", "left_semi"))
    apart = met.join(loose, "node").groupBy("node").agg(F.sort_array(F.collect_list("bucket")).alias("units"))
    whole = groups.join(loose, "node", "left_anti").select("node", F.array("component").alias("units"))
    return apart.unionByName(whole)


def overlap(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sizes of the intersections of two lists of sets of 64-bit values."""
    sets = [np.frombuffer(x, np.uint64) for x in (*a, *b)]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(a), len(b)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[i:j], column[i:j] - start] = 1
        out += part[:len(a)] @ part[len(a):].T
    return out


def link_classes(items: DataFrame, payload: Callable[[DataFrame], DataFrame],
                 similar: Callable[[list[bytes], list[bytes]], np.ndarray]) -> DataFrame:
    """Classes of equal items and the links between them.

    ``items`` has one row per item: ``key`` (equal for equal items), ``size``
    of its payload and ``buckets``. ``payload`` gets a table with one row per
    class (key, member: the smallest ``row_key`` in it) and returns (key,
    payload). ``similar`` compares two lists of payloads and returns a matrix
    of booleans. Returns a row per class that has links: key, ``links`` (items
    of other classes linked to it) and ``component`` (smallest key reached by
    links; candidates that are not similar connect nothing).
    """
    near = items.withColumn("node", F.xxhash64("key")).join(candidate_units(items), "node")
    classes = materialize(near.groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"), F.min("row_key").alias("member"),
        F.max("units").alias("units")))
    placed = classes.select("key", "size", F.explode("units").alias("unit"))
    sizes = [F.count(F.lit(1)) / BLOCK_ITEMS, F.sum("size") / BLOCK_SIZE]
    units = materialize(placed.groupBy("unit").agg(F.greatest(*sizes).alias("fill"))
                        .withColumn("blocks", F.ceil("fill").cast("int")))
    bins = max(1, int(units.where("blocks = 1").agg(F.sum("fill")).first()[0] or 0))
    own = F.pmod(F.xxhash64(F.lit("block"), "key"), F.col("blocks")).cast("int")
    task = F.when(F.col("blocks") > 1, F.col("unit")).otherwise(F.pmod("unit", F.lit(bins)))  # small units share tasks
    placed = (classes.join(payload(classes.select("key", "member")), "key")
              .select("key", "copies", "units", "payload", F.explode("units").alias("unit"))
              .join(units, "unit").withColumns({"block": own, "task": task})
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "unit", "key", "copies", "block", "units", "payload"))

    def compare_unit(unit: int, keys: np.ndarray, copies: np.ndarray, block: np.ndarray, units: list[np.ndarray],
                     data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys with links, the number of links, and the smallest key reached by them."""
        every = np.arange(len(keys))
        a, b = (np.flatnonzero(block == k) for k in (block.min(), block.max()))
        near = similar([data[i] for i in a], [data[i] for i in b])
        if near.any():
            before = [u[u < unit].tobytes() for u in units]  # pairs that share an earlier unit were counted there
            if any(before):
                near &= overlap([before[i] for i in a], [before[i] for i in b]) == 0
        sides = [(a, b, near), (b, a, near.T)]
        if block.min() == block.max():
            np.fill_diagonal(near, False)
            sides = sides[:1]
        links, root = np.zeros(len(keys), np.int64), every
        for one, two, near in sides:
            links[one] = near @ copies[two]
        while links.any():
            last = root
            for one, two, near in sides:
                root = root.copy()
                root[one] = np.minimum(root[one], np.where(near, root[two][None], len(keys)).min(axis=1))
            root = root[root]
            if (root == last).all():
                break
        linked = links > 0
        return keys[linked], links[linked], keys[root[linked]]

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["unit", "key"])
        unit, keys, copies, block = (group[c].to_numpy() for c in ("unit", "key", "copies", "block"))
        units, data = group["units"].tolist(), group["payload"].tolist()
        edges = [0, *(np.flatnonzero(np.diff(unit)) + 1), len(group)]
        found = []
        for i, j in zip(edges, edges[1:]):
            if key[1] == key[2] or block[i:j].min() < block[i:j].max():
                found.append(compare_unit(unit[i], keys[i:j], copies[i:j], block[i:j], units[i:j], data[i:j]))
        if not found:
            return pd.DataFrame({"key": [], "links": [], "root": []}).astype({"key": object, "root": object})
        return pd.DataFrame(dict(zip(("key", "links", "root"), map(np.concatenate, zip(*found)))))

    found = materialize(placed.groupBy("task", "low", "high")
                        .applyInPandas(compare, "key string, links long, root string"))
    joined = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    return (found.groupBy("key").agg(F.sum("links").alias("links"))
            .join(joined.withColumnRenamed("node", "key"), "key"))


def with_links(items: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """``items`` (``id_column``, row_key, key) with ``n_links`` (other items that
    are equal or linked), ``component_id`` (smallest id connected with it) and
    ``first`` (whether it is the one item that stands for its component: the
    smallest id, then the smallest row_key). A null key links with nothing."""
    order = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), "row_key")
    classes = (items.where("key IS NOT NULL").groupBy("key")
               .agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias("least"))
               .join(found, "key", "left").where("copies > 1 OR links > 0")
               .withColumn("component", F.coalesce("component", "key")))
    classes = materialize(classes)
    heads = classes.groupBy("component").agg(F.min("least").alias("head"))
    known = materialize(classes.join(heads, "component").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "head"))
    return items.join(known, "key", "left").select(
        *items.columns, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("head").isNull(), F.col(id_column)).otherwise(F.col("head.id")).alias("component_id"),
        F.coalesce(F.col("head") == order, F.lit(True)).alias("first"))
