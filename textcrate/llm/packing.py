"""Pack tokenised documents into fixed-length training sequences.

Packing needs only how many pieces there are of each length, a table no longer
than a sequence. Long pieces are put into groups of equal size and rounded up
to the longest of their group, which leaves few sizes; combinations of these
sizes that fill a sequence best are chosen and repeated. The real pieces then
take the places of the rounded ones, and short pieces go where they fit best.
Executors turn the plan into places by each piece's rank among its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import load
from textcrate.llm.tokens import WordTokenizer
from textcrate.operators.ranking import global_rank, hash_bucket
from textcrate.session import materialize

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"

#: Equal sequences: their number, and (length, rank of the first piece, offset) of their pieces.
Bins = tuple[int, list[tuple[int, int, int]]]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each row of ``docs`` (doc_id,
    text): doc_id, piece, start, length and ``ids``, little-endian 32-bit ids.
    Every text is followed by the id ``end``; a null text is empty. The
    tokenizer file is read here and sent to the executors."""
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordTokenizer(source.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = []
                part = batch.iloc[first:first + 1000]
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = np.append(coder.encode(text or ""), np.uint32(end)).astype("<u4")
                    rows += [(doc_id, k, at, min(capacity, len(ids) - at), ids[at:at + capacity].tobytes())
                             for k, at in enumerate(range(0, len(ids), capacity))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _best_fill(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Indexes of sizes (with repeats) that fill ``capacity`` best, the largest
    one left among them. Bit s of a number says that sum s can be reached."""
    first = next(k for k, n in enumerate(left) if n)
    room = capacity - sizes[first]
    keep = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for k in range(first, len(sizes)):
        for _ in range(min(left[k] - (k == first), room // sizes[k])):
            steps.append((k, reached))
            reached |= (reached << sizes[k]) & keep
            if reached == steps[-1][1]:
                steps.pop()
                break
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, [first]
    for k, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(k)
            total -= sizes[k]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 100, short: float = 2.5) -> list[Bins]:
    """Sequences for ``counts[length]`` pieces of each length; pieces of one
    length are told apart by their rank from 0. Pieces above ``capacity /
    short`` count as long and are rounded up within ``groups`` groups."""
    used: dict[int, int] = defaultdict(int)
    open_bins: dict[int, list[Bins]] = defaultdict(list)

    def place(bins: list[Bins], length: int, n: int) -> list[Bins]:
        """One piece of ``length`` for the first ``n`` sequences of ``bins``."""
        out = []
        for count, items in bins:
            take = min(count, n)
            if take:
                out.append((take, [*items, (length, used[length], sum(i[0] for i in items))]))
                used[length] += take
                n -= take
            if take < count:
                out.append((count - take, [(size, rank + take, at) for size, rank, at in items]))
        return out

    long = [[length, counts[length]] for length in sorted(counts, reverse=True) if length * short > capacity]
    each = max(1, -(-sum(n for _, n in long) // groups))
    members: list[list[list[int]]] = []
    for length, n in long:
        while n:
            room = each - sum(m[1] for m in members[-1]) if members else 0
            if room <= 0:
                members.append([])
                room = each
            members[-1].append([length, min(n, room)])
            n -= min(n, room)
    sizes, left = [m[0][0] for m in members], [sum(x[1] for x in m) for m in members]
    while any(left):
        chosen = _best_fill(sizes, left, capacity)
        times = min(left[k] // chosen.count(k) for k in set(chosen))
        bins: list[Bins] = [(times, [])]
        for k in chosen:
            left[k] -= times
            done, rest = [], bins
            while rest:
                length, n = members[k][0]
                total = sum(count for count, _ in rest)
                placed = place(rest, length, min(n, total))
                members[k][0][1] -= min(n, total)
                if not members[k][0][1]:
                    members[k].pop(0)
                filled, rest, n = [], [], min(n, total)
                for b in placed:
                    (filled if n > 0 else rest).append(b)
                    n -= b[0]
                done += filled
            bins = done
        for b in bins:
            open_bins[capacity - sum(i[0] for i in b[1])].append(b)

    for length in sorted((k for k in counts if k * short <= capacity), reverse=True):
        n = counts[length]
        while n:
            free = next((f for f in range(length, capacity + 1) if open_bins.get(f)), None)
            if free is None:
                each = min(n, capacity // length)
                open_bins[capacity].append((n // each, []))
                free = capacity
            bins = open_bins[free].pop()
            times = max(1, min(free // length, n // bins[0]))
            for _ in range(times):
                placed = place([bins], length, n)
                n -= placed[0][0]
                if len(placed) > 1:
                    open_bins[free].append(placed[1])
                bins = placed[0]
            open_bins[free - times * length].append(bins)
    return [b for bins in open_bins.values() for b in bins]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length from 1 to ``capacity``, any other
    columns) with the ``sequence_id`` and the ``offset`` of each. Offsets are
    gapless from 0. The input is read twice, so it should be a table."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, base = [], 0
    for n, items in plan_packing(counts, capacity):
        places += [(length << 48 | rank, base, offset) for length, rank, offset in items]
        base += n
    keys, bases, offsets = (np.array(x, np.int64) for x in (zip(*sorted(places)) if places else ([], [], [])))

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64) - 1
        at = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": bases[at] + key - keys[at], "offset": offsets[at]})

    mark = F.xxhash64("doc_id", "piece")
    ranked = global_rank(pieces, [mark, "doc_id", "piece"], hash_bucket(mark), ["length"], "_rank")
    return (ranked.withColumn("_place", locate("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences, with a
    CRC-32 of its token ids."""
    pieces = token_pieces(load(spark, base_dir, "documents"), default_tokenizer())
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def pack_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of ``docs`` with their token ids and places in the sequences."""
    return pack(materialize(token_pieces(docs, default_tokenizer())))
