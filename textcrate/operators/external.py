"""Run models and tokenizers made elsewhere on Spark partitions.

Both operators move Arrow batches to Python workers and load their model or
tokenizer once per task (not per row): ``predict_batch_udf`` feeds fixed-size
numpy batches to a caller's predict function, and the subword encoder runs a
``tokenizers`` tokenizer over whole Arrow batches with ``encode_batch``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textcrate.functions import scores as SC
from textcrate.session import ship_by_value


def score_external(df: DataFrame, ids_col: str, make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
                   seq_len: int, batch_size: int = 64, keep: list[str] | None = None) -> DataFrame:
    """Class ``scores`` (and the first index of the largest as
    ``prediction``) from a model trained elsewhere.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from an ``(n, seq_len)`` integer array to an ``(n, classes)``
    score array.
    """
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[seq_len]])
    keep = keep or []
    out = df.select(*keep, udf(F.col(ids_col)).alias("scores"))
    return out.withColumn("prediction", SC.argmax(F.col("scores")))


#: Texts that a tokenizer encodes at a time. Its result takes far more memory than the ids.
TOGETHER = 256


def encoded_parts(tokenizer, batch: pd.DataFrame, id_col: str, max_ids: int) -> Iterator[pd.DataFrame]:
    """``id_col`` and the first ``max_ids`` ids of each ``_text`` of ``batch``,
    ``TOGETHER`` texts at a time."""
    for a in range(0, len(batch), TOGETHER):
        part = batch.iloc[a:a + TOGETHER]
        found = tokenizer.encode_batch(part["_text"].tolist(), add_special_tokens=False)
        yield pd.DataFrame({id_col: part[id_col].to_numpy(), "ids": [np.array(e.ids[:max_ids], np.int32) for e in found]})


def subword_encode(df: DataFrame, text_col: str, tokenizer_json: str, id_col: str, max_chars: int = 512,
                   max_ids: int = 512) -> DataFrame:
    """Cut each text to ``max_chars`` characters (JVM), encode it with the
    tokenizer described by ``tokenizer_json`` and keep at most ``max_ids``
    ids. Returns ``id_col, ids, n_ids``."""
    ship_by_value(sys.modules[__name__])
    cut = df.select(id_col, F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, max_chars).alias("_text"))
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            yield from encoded_parts(tok, batch, id_col, max_ids)

    return cut.mapInPandas(encode, schema).withColumn("n_ids", F.size("ids"))
