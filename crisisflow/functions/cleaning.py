"""The stemming cleaner and the model input text, as Column expressions.

Training and serving build the model text with these same functions, so a
post always gets the same features in batch and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.functions.stemming import stem_array
from crisisflow.functions.stopwords import english_stop_words


def stemmed_text(text_col: Column, stop_words: list[str] | None = None) -> Column:
    """The stemming cleaner as one Column: tokens, stems, single spaces."""
    stops = list(english_stop_words()) if stop_words is None else stop_words
    return F.array_join(stem_array(T.stem_input_tokens(text_col, stops)), " ")


def keyword_text_column(keyword_col: str = "keyword", text_col: str = "text",
                        stop_words: list[str] | None = None) -> Column:
    """Model input text: cleaned decoded keyword, a space, cleaned text."""
    kw_raw = F.coalesce(T.percent_decode(keyword_col), F.lit("none"))
    kw = F.when(kw_raw == "none", F.lit("none")).otherwise(stemmed_text(kw_raw, stop_words))
    return F.trim(F.concat_ws(" ", kw, stemmed_text(F.col(text_col), stop_words)))
