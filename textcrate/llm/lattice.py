"""Near-duplicate vectors by lattice hashing.

A random projection takes a vector to blocks of eight numbers. Each block is
decoded to the nearest point of the E8 lattice, the densest packing in eight
dimensions, so that close vectors tend to share their points. Several tables
with their own projections, and a neighbouring lattice point for each block,
make up for pairs that a cell wall separates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import load, mix64
from textcrate.llm.links import link_classes, with_links
from textcrate.session import materialize

#: Width of a lattice cell against the projected coordinates of unit vectors.
SCALE = 1.6
#: Lattice points that name a cell. Two suit up to some ten million vectors of a label.
BLOCKS = 2


def e8_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Doubled coordinates of the nearest E8 point of each row of eight, and of
    the nearest one in the lattice's other half, a neighbouring cell."""
    found, far = [], []
    for shift in (0.0, 0.5):
        y = x - shift
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=-1)[..., None]
        step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0)
        odd = (near.sum(axis=-1, keepdims=True) % 2) != 0
        at = np.take_along_axis(near, worst, -1)
        np.put_along_axis(near, worst, np.where(odd, at + step, at), -1)
        found.append(2 * (near + shift))
        far.append(((y - near) ** 2).sum(axis=-1, keepdims=True))
    first = far[0] <= far[1]
    return np.where(first, *found), np.where(first, *found[::-1])


def cell_keys(unit: np.ndarray, tables: int, blocks: int, seed: int = 8) -> np.ndarray:
    """Keys of the cells of each unit vector: per table its own cell and, for
    each block, the one with that block's neighbouring point."""
    random = np.random.default_rng(seed)
    keys = []
    for table in range(tables):
        plane = random.standard_normal((unit.shape[1], 8 * blocks)) / SCALE
        own, other = e8_points((unit @ plane).reshape(len(unit), blocks, 8))
        weights = random.integers(1, 1 << 62, (blocks, 8), dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        a, b = ((p.astype(np.int64).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64) for p in (own, other))
        base = a.sum(axis=1, dtype=np.uint64)
        keys += [base] + [base - a[:, k] + b[:, k] for k in range(blocks)]
        keys[-blocks - 1:] = [mix64(k + np.uint64(table)) for k in keys[-blocks - 1:]]
    return np.stack(keys, axis=1).view(np.int64)


def tables_for(width: int, blocks: int, cosine: float, recall: float) -> int:
    """Tables needed to bring pairs at ``cosine`` together with probability
    ``recall``, from the share of simulated pairs that meet in one table."""
    random = np.random.default_rng(5)
    a, b = (random.standard_normal((4000, width)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    one, two = (cell_keys(x, 4, blocks).reshape(len(x), 4, -1) for x in (a, cosine * a + math.sqrt(1 - cosine ** 2) * b))
    met = float((one[:, :, :, None] == two[:, :, None, :]).any(axis=(2, 3)).mean())
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - min(met, 0.999)))))


def hashed_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.99, blocks: int = BLOCKS) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) as items for linking: row_key, a
    ``key`` for equal (label, vector) pairs, ``payload`` (the unit vector in
    double precision), its ``size`` and ``buckets``. Null, zero and non-finite
    vectors, and vectors without a label, get a null key and no bucket. More
    ``blocks`` make smaller cells, with fewer chance meetings, and more tables."""
    tables: dict[int, int] = {r[0]: 0 for r in vectors.select(F.size("embedding")).distinct().collect() if (r[0] or 0) > 0}
    for width in tables:
        tables[width] = tables_for(width, blocks, cosine, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["vec_id"]].assign(key=None, payload=None, size=0, buckets=None)
            rows: dict[int, list[tuple[int, np.ndarray]]] = {}
            for i, (vector, label) in enumerate(zip(batch["embedding"], batch["label"])):
                if vector is not None and len(vector) and not pd.isna(label):
                    x = np.array([np.nan if v is None else v for v in vector], np.float64)
                    if np.isfinite(x).all() and x.any():
                        rows.setdefault(len(x), []).append((i, x / np.abs(x).max()))
            keys, data, sizes, buckets = ([None] * len(batch) for _ in range(4))
            for width, own in rows.items():
                unit = np.stack([x for _, x in own])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cells = cell_keys(unit, tables[width], blocks)
                for (i, _), x, cell in zip(own, unit, cells):
                    mark = np.uint64(hash((int(batch["label"].iat[i]), width)) & (2 ** 63 - 1))
                    data[i], sizes[i] = x.tobytes(), width
                    keys[i] = hashlib.blake2b(data[i], digest_size=16, key=str((batch["label"].iat[i], width)).encode()).hexdigest()
                    buckets[i] = mix64(cell.view(np.uint64) ^ mark).view(np.int64)
            yield out.assign(key=keys, payload=data, size=[s or 0 for s in sizes], buckets=buckets)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    kind = f"vec_id {id_type}, key string, payload binary, size int, buckets array<long>"
    return (vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).mapInPandas(hashed, kind)
            .withColumn("row_key", F.xxhash64("vec_id", "key")))


def link_vectors(vectors: DataFrame, cosine: float = 0.93, blocks: int = BLOCKS) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``cosine``:
    vec_id, ``n_links``, ``component_id`` and ``first`` for each row of
    ``vectors`` (vec_id, embedding, label); see :func:`hashed_vectors` for rows
    that link with nothing."""
    items = materialize(hashed_vectors(vectors, cosine, blocks=blocks))

    def near(a: list[bytes], b: list[bytes]) -> np.ndarray:
        one, two = (np.frombuffer(b"".join(x), np.float64).reshape(len(x), -1) for x in (a, b))
        return one @ two.T >= cosine

    def payload(classes: DataFrame) -> DataFrame:
        own = items.select("row_key", "payload", F.col("key").alias("_key"))
        return (classes.join(own, (classes["member"] == own["row_key"]) & (classes["key"] == own["_key"]))
                .select("key", "payload"))

    found = link_classes(items.where("key IS NOT NULL").select("key", "size", "buckets", "row_key"), payload, near)
    return with_links(items.select("vec_id", "row_key", "key"), found, "vec_id").drop("row_key", "key")


def find_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of a group stays."""
    found = link_vectors(load(spark, base_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
