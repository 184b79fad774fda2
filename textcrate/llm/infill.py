"""Fill-in-the-middle examples: texts cut in three at word boundaries and
reordered, so that a model learns to write what stands between two parts.

The cuts fall on randomly drawn boundaries. A compressed set holds the
boundaries of many texts at once and finds the k-th of them without a list of
all: positions are split into containers of 65,536, each stored as an array, a
bitmap or runs, whichever is smallest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Positions in a container, and texts whose boundaries share a set.
SPAN, TEXTS = 1 << 16, 500

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: Place of the k-th set bit of each byte.
_BIT_AT = np.argsort(1 - _BITS, axis=1, kind="stable")


class BoundarySet:
    """Set of positions, built from one boolean per position."""

    def __init__(self, marks: np.ndarray):
        self.containers = [self._compress(marks[a:a + SPAN]) for a in range(0, len(marks), SPAN)]
        sizes = [int(marks[a:a + SPAN].sum()) for a in range(0, len(marks), SPAN)]
        #: Members before each container, and in all.
        self.before = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))

    @staticmethod
    def _compress(marks: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        """Kind, data and cumulative number of members. For runs, the data are
        first positions; for a bitmap, bytes."""
        places = np.flatnonzero(marks)
        edges = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        cost = {"runs": 4 * len(edges), "array": 2 * len(places), "bitmap": SPAN // 8}
        kind = min(cost, key=cost.get)
        if kind == "runs":
            return kind, places[edges].astype(np.uint16), np.append(edges, len(places)).astype(np.uint32)
        if kind == "array":
            return kind, places.astype(np.uint16), np.empty(0, np.uint32)
        data = np.packbits(marks, bitorder="little")
        return kind, data, np.concatenate(([0], np.cumsum(np.bitwise_count(data), dtype=np.uint32)))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Position of the member that has ``rank`` smaller ones, for each of ``ranks``."""
        found = np.empty(len(ranks), np.int64)
        own = np.searchsorted(self.before, ranks, side="right") - 1
        for c in np.unique(own):
            at = np.flatnonzero(own == c)
            kind, data, counts = self.containers[c]
            local = ranks[at] - self.before[c]
            if kind == "array":
                place = data[local].astype(np.int64)
            else:
                part = np.searchsorted(counts, local, side="right") - 1
                rest = local - counts[part]
                place = data[part].astype(np.int64) + rest if kind == "runs" else 8 * part + _BIT_AT[data[part], rest]
            found[at] = c * SPAN + place
        return found


def cut_offsets(texts: list[str], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each text, its number of units and the offsets at which the units
    number ``one`` and ``two``, modulo that number plus 1, begin; the smaller
    offset first. A unit is a run of ASCII letters or any other character."""
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) | np.uint32(32)
    letter = (code >= ord("a")) & (code <= ord("z"))
    marks = np.ones(len(code) + 1, bool)
    marks[1:-1] = ~(letter[1:] & letter[:-1])
    marks[starts] = True
    before = np.concatenate(([0], np.cumsum(marks[:-1], dtype=np.int64)))[starts]
    units, boundaries = np.diff(before), BoundarySet(marks)
    cuts = np.stack([boundaries.select(before[:-1] + draw % (units + 1)) for draw in (one, two)], axis=1) - starts[:-1, None]
    return np.column_stack((units, np.sort(cuts, axis=1)))


def _cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    parts = [cut_offsets(texts.iloc[a:a + TEXTS].tolist(), one.iloc[a:a + TEXTS].to_numpy(), two.iloc[a:a + TEXTS].to_numpy())
             for a in range(0, len(texts), TEXTS)]
    return pd.DataFrame(np.concatenate(parts) if parts else np.empty((0, 3), np.int64), columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Training text of each row of ``docs`` (doc_id, text): doc_id, ``n`` (units
    of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle;
    ``plain`` is the text as it is: a share of all texts, empty and null ones,
    and those that hold a marker. Draws depend on ``seed`` and doc_id alone; a
    null doc_id draws like an empty one. Repeated rows stay."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (draws[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    rows = (docs.select("doc_id", text.alias("text"), digest.alias("_digest"))
            .select("doc_id", "text", form.alias("form"), cuts("text", draws[0], draws[1]).alias("_cut")))
    first, second = F.col("_cut.first"), F.col("_cut.second")
    prefix = F.substring("text", F.lit(1), first.cast("int"))
    middle = F.substring("text", (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring("text", (second + 1).cast("int"), F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", F.col("_cut.n").alias("n"), "form", F.when(cut, first).alias("prefix_chars"),
                       F.when(cut, second - first).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The original text, from an output of :func:`fill_in_middle` and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    a, b, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(a, middle, b)).otherwise(F.concat(b, middle, a))


def infill_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut and reordered, with digests of the output and of
    the text restored from it."""
    rows = fill_in_middle(load(spark, base_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
