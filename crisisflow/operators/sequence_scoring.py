"""Score padded word-id sequences with an externally trained sequence model.

MLlib has no recurrent networks, so a recurrent model trained elsewhere is
applied with ``predict_batch_udf``: the caller passes a loader that returns a
function from an (n, L) int32 batch to n probabilities.  The loader runs once
per Python worker, and rows reach the model in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def score_sequences(padded: DataFrame, loader: Callable[[], Callable[[np.ndarray], np.ndarray]],
                    length: int, key_cols: list[str], batch_size: int = 512,
                    threshold: float = 0.5) -> DataFrame:
    """(keys..., probability, prediction) for each padded sequence of ``length`` ids.

    Sequences of another length are not sent to the model; they get a NULL
    probability and the error 'bad_length', and the rest are scored as usual.
    """
    udf = predict_batch_udf(loader, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[length]])
    ok = F.size("padded") == length
    good = padded.where(ok).select(*key_cols, udf(F.col("padded")).alias("probability"),
                                   F.lit(None).cast("string").alias("error"))
    bad = padded.where(~ok).select(*key_cols, F.lit(None).cast("double").alias("probability"),
                                   F.lit("bad_length").alias("error"))
    out = good.unionByName(bad)
    return out.withColumn("prediction", (F.col("probability") > threshold).cast("int"))
