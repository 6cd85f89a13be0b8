"""English stop words.

The default list is Spark MLlib's built-in English list (181 words), read
from ``StopWordsRemover`` so the library ships no copy of its own.
"""

from __future__ import annotations

from functools import lru_cache


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark's default English stop-word list, in its own order."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))
