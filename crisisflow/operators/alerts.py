"""Alert threshold and alert lines for scored records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_PREFIX = "POSSIBLE DISASTER: "


def alert_threshold(scored: DataFrame, threshold: float = 0.5,
                    prob_col: str = "probability") -> DataFrame:
    """Rows whose probability reaches ``threshold``; NULL scores never pass.

    A lower threshold favours recall; 0 keeps every scored row.
    """
    p = F.col(prob_col)
    return scored.where(p.isNotNull() & (p >= F.lit(threshold)))


def four_places(p) -> F.Column:
    """A probability with exactly four digits after the point, half up."""
    return F.round(p.cast("decimal(20,10)"), 4).cast("decimal(20,4)").cast("string")


def alert_lines(kept: DataFrame, piece_col: str = "piece",
                prob_col: str = "probability") -> DataFrame:
    """Add ``line``: prefix, the raw record piece and its probability."""
    return kept.withColumn("line", F.concat(F.lit(ALERT_PREFIX), F.col(piece_col),
                                            F.lit(" probability: "), four_places(F.col(prob_col))))


def emit_lines(lines: DataFrame, sink: str = "files", path: str | None = None) -> None:
    """Send alert lines to the console or append them as text files."""
    if sink == "console":
        lines.select("line").show(truncate=False)
    elif sink == "files":
        if not path:
            raise ValueError("a path is needed for the files sink")
        lines.select("line").write.mode("append").text(path)
    else:
        raise ValueError(f"unknown sink {sink!r}")
