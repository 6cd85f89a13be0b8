"""Delimited wire records: ``text _split_ location _split_ coords _row_end``.

Decoding is a per-row Column expression (split, filter, posexplode), so it
runs unchanged on a stream.  Reassembly across line breaks needs the order of
the whole stream and is built from a distributed prefix sum instead of a
single ordered pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators.ranking import prefix_sum

ROW_END = "_row_end"
FIELD_SPLIT = "_split_"
MISSING = "None"


def _field(pieces: Column, i: int) -> Column:
    """Piece ``i`` trimmed of spaces; empty or 'None' becomes NULL."""
    v = F.trim(F.get(pieces, i))
    return F.when(v.isNull() | (v == "") | (v == MISSING), F.lit(None).cast("string")).otherwise(v)


def parse_coords(field: Column) -> Column:
    """'[a, b]' with two numbers -> ARRAY<DOUBLE>; anything else NULL."""
    arr = F.from_json(field, "array<double>")
    ok = (F.size(arr) == 2) & F.forall(arr, lambda x: x.isNotNull())
    return F.when(field.rlike(r"^\[[^\[\]]*\]$") & arr.isNotNull() & ok, arr)


def record_fields(piece: Column) -> list[Column]:
    """Text, location and coords of one record piece."""
    parts = F.split(piece, FIELD_SPLIT, -1)
    return [_field(parts, 0).alias("text"), _field(parts, 1).alias("location"),
            parse_coords(_field(parts, 2)).alias("coords")]


def decode_wire_lines(lines: DataFrame, keep_piece: bool = False) -> DataFrame:
    """Every record of every line: (chunk_id, pos, text, location, coords).

    Pieces between '_row_end' markers that are empty or white space are
    dropped before numbering, so ``pos`` counts kept records from 0.  With
    ``keep_piece`` the raw, untrimmed piece is kept as ``piece``.
    """
    pieces = F.filter(F.split(F.col("value"), ROW_END, -1), lambda p: ~T.is_blank(p))
    exploded = lines.select("chunk_id", F.posexplode(pieces).alias("pos", "piece"))
    cols = [F.col("chunk_id"), F.col("pos").cast("int").alias("pos"), *record_fields(F.col("piece"))]
    if keep_piece:
        cols.append(F.col("piece"))
    return exploded.select(*cols)


def first_record_only(lines: DataFrame) -> DataFrame:
    """One row per line from its first record only: (chunk_id, text, location)."""
    first = F.substring_index(F.col("value"), ROW_END, 1)
    parts = F.split(first, FIELD_SPLIT, -1)
    return lines.select("chunk_id", _field(parts, 0).alias("text"), _field(parts, 1).alias("location"))


def plain_decimal(number: Column) -> Column:
    """The shortest round-trip decimal form of a double, always without an exponent."""
    text = number.cast("string")
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$|[-.]", "")
    power = F.regexp_extract(text, "E(.+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    fraction = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(power < 0, small).when(power >= 0, large).otherwise(text)


def encode_wire_record(text: Column, location: Column, coords: Column) -> Column:
    """Frame a record; NULL location or coords are written as 'None'.

    Coordinates are written in plain decimal form.
    """
    coord_text = F.concat(F.lit("["), plain_decimal(coords[0]), F.lit(", "),
                          plain_decimal(coords[1]), F.lit("]"))
    return F.concat(text, F.lit(f" {FIELD_SPLIT} "), F.coalesce(location, F.lit(MISSING)),
                    F.lit(f" {FIELD_SPLIT} "), F.coalesce(coord_text, F.lit(MISSING)),
                    F.lit(f" {ROW_END}"))


def read_wire_text(spark, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw producer output (records framed by ' _row_end', no line
    breaks of their own) as one row per record: (chunk_id, value).

    Splitting on the record marker instead of on line feeds keeps a post
    that contains a line break in one piece.  With ``streaming`` the folder
    is read as a file stream.  chunk_id is a hash of the file's name and the
    record, the same in every reading; repeats within a file share it.
    """
    reader = (spark.readStream if streaming else spark.read).format("text").option("lineSep", " " + ROW_END)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path).select(F.xxhash64(F.input_file_name(), "value").alias("chunk_id"), "value")
    return df.where(~T.is_blank(F.regexp_replace("value", "\n", "")))


def wire_pieces(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """The stream of lines cut at record markers: (seq, raw, ended).

    The stream is every value in chunk_id order, each followed by a line feed,
    cut after each ' _row_end'.  ``ended`` is false for the piece after the
    last marker.  A marker never spans two lines (a line feed separates them),
    so the k-th fragment of a line belongs to piece number ``markers before
    this line + k``.  The markers before each line are a distributed prefix sum
    over chunk_id.  A record between two markers of one line is whole; only the
    fragments at the ends of lines are grouped and glued in chunk order.  A run
    of lines with no marker at all lands in one group, which is what the
    format means.
    """
    marker = " " + ROW_END
    # The prefix sum runs on (chunk_id, marker count) only; the text joins it
    # afterwards, so the lines themselves are shuffled once.
    counts = lines.select("chunk_id", (F.size(F.split("value", marker, -1)) - 1).cast("long")
                          .alias("markers"))
    before = prefix_sum(counts, ["chunk_id"], "markers", "before", buckets=buckets)
    numbered = lines.select("chunk_id", "value").join(before.select("chunk_id", "markers", "before"), "chunk_id")
    fragments = numbered.select("chunk_id", "markers", "before",
                                F.posexplode(F.split(F.concat("value", F.lit("\n")), marker, -1)).alias("k", "raw"))
    placed = fragments.select("chunk_id", (F.col("before") + F.col("k")).alias("seq"), "raw",
                              (F.col("k") < F.col("markers")).alias("ended"), (F.col("k") > 0).alias("begun"))
    whole = placed.where("begun and ended").select("seq", "raw", "ended")
    glued = (placed.where("not (begun and ended)").groupBy("seq")
             .agg(F.array_sort(F.collect_list(F.struct("chunk_id", "raw"))).alias("parts"), F.max("ended").alias("ended")))
    return whole.unionByName(glued.select("seq", F.array_join("parts.raw", "").alias("raw"), "ended"))


def piece_records(pieces: DataFrame) -> DataFrame:
    """(seq, record) of the pieces that hold more than white space, with line
    feeds as spaces."""
    return pieces.where(~T.is_blank(F.regexp_replace("raw", "\n", ""))).select(
        F.col("seq").cast("long").alias("seq"), F.trim(F.regexp_replace("raw", "\n", " ")).alias("record"))


def reassemble_wire_stream(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rebuild records that line breaks split across reads: (seq, record).
    See ``wire_pieces``; text after the last marker is a record too."""
    return piece_records(wire_pieces(lines, buckets))
