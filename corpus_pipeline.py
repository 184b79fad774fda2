"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textcrate.llm.common import load
from textcrate.llm.exact import drop_copies
from textcrate.llm.langid import keep_identified
from textcrate.llm.mixing import sample_mix
from textcrate.llm.ngram_join import drop_near_documents
from textcrate.llm.packing import pack_texts
from textcrate.session import materialize

STAGES = [
    ("language identification", keep_identified),
    ("exact copies", drop_copies),
    ("near copies", drop_near_documents),
    ("source mix", sample_mix),
    ("packing", pack_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = load(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
