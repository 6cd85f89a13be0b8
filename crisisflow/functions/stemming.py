"""Arrow-batched Spark wrappers around the Porter2 stemmer.

Both UDFs receive whole Arrow batches and stem each distinct word of a batch
once; Arrow puts the stems in place, so Python never sees the single tokens.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from crisisflow.functions import stemmer as _stemmer

# Ship the stemmer with the UDFs themselves, so Python workers need no copy
# of this package installed.
cloudpickle.register_pickle_by_value(_stemmer)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
stem = _stemmer.stem


def _stem_words(words: pa.Array) -> pa.Array:
    coded = words.dictionary_encode()
    return pa.array([stem(w) for w in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def _stem_arrays(tokens: pa.Array) -> pa.Array:
    sizes = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _stem_words(tokens.flatten()), mask=tokens.is_null())


# Stemming is deterministic, but the UDFs are marked otherwise so that the
# optimizer never copies them into pushed-down filters, where Python UDFs
# cannot be evaluated.
stem_array = F.arrow_udf(_stem_arrays, ArrayType(StringType())).asNondeterministic()
stem_word = F.arrow_udf(_stem_words, StringType()).asNondeterministic()


def stemmed(tokens: Column) -> Column:
    """Column helper: the stems of a token array."""
    return stem_array(tokens)
