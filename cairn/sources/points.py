"""Landed point files: one text line per row, ``x y`` separated by blanks or tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ranking import global_rank
from cairn.session import cut, join_model

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_point_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                      text_col: str = "line") -> DataFrame:
    """Parse point lines into ``(file_name, line_no, x, y)``.

    A trailing carriage return is dropped, outer blanks and tabs are ignored and
    the rest is split on runs of blanks or tabs.  A line is a point only if it
    holds exactly two finite decimal numbers; anything else (one or three
    numbers, NaN, a header, a comment, nothing) is skipped.  Rows that repeat
    are points each time.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(text_col), r"\r$", ""), r"^[ \t]+|[ \t]+$", "")
    tokens = F.split(text, r"[ \t]+")
    x_txt, y_txt = F.get(tokens, 0), F.get(tokens, 1)
    parsed = lines.select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).cast("int").alias("line_no"),
        tokens.alias("_tok"), x_txt.alias("_xt"), y_txt.alias("_yt"),
    ).where(
        (F.size("_tok") == 2) & F.col("_xt").rlike(NUMBER_PATTERN) & F.col("_yt").rlike(NUMBER_PATTERN)
    ).select(
        "file_name", "line_no",
        F.col("_xt").cast("double").alias("x"), F.col("_yt").cast("double").alias("y"),
    ).where(~F.isnan("x") & ~F.isnan("y") & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    return parsed


def write_point_csv(points: DataFrame, path: str, label_col: str) -> None:
    """Write one CSV per point file, header ``X,Y,Cluster``, below ``path/file_name=<name>/``."""
    (points.select("file_name", F.col("x").alias("X"), F.col("y").alias("Y"),
                   F.col(label_col).alias("Cluster"))
     .repartition("file_name").sortWithinPartitions("file_name", "X", "Y")
     .write.mode("overwrite").partitionBy("file_name").option("header", True).csv(path))


def read_labeled_points(spark, path: str, file_glob: str = "*.csv") -> DataFrame:
    """Read labelled point CSV files with a header.

    Each file's own header decides: columns named exactly ``x``, ``y`` and
    ``label`` are used when it has all three; otherwise its first three columns
    are taken as x, y, label.  A file with fewer than three columns is an error.
    ``file_name`` is the ``file_name=<name>`` folder a file sits in (else the
    file's own name), and ``row_no`` counts its data lines from 1 in file order,
    numbered by an exact distributed rank.
    """
    raw = spark.read.option("pathGlobFilter", file_glob).text(path)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    # Commas outside quotes separate the fields.
    fields = F.transform(F.split("value", r',(?=(?:[^"]*"[^"]*")*[^"]*$)'), lambda v: F.regexp_replace(v, '^"|"$', ""))
    lines = raw.select(name.cast("string").alias("file_name"), F.col("_metadata.file_path").alias("_path"), F.struct(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("_at"), fields.alias("_fields")).where(F.col("value") != "")
    headers = cut(lines.groupBy("_path").agg(F.min(F.struct("_at", "_fields")).alias("_first")))
    short = headers.where(F.size("_first._fields") < 3).select("_path", "_first._fields").first()
    if short:
        raise ValueError(f"labelled point files need three columns, found {short['_fields']} in {short['_path']}")
    named = F.size(F.array_intersect("_first._fields", F.array(*[F.lit(c) for c in ("x", "y", "label")]))) == 3
    places = [F.when(named, F.array_position("_first._fields", c)).otherwise(i).cast("int") for i, c in enumerate(("x", "y", "label"), 1)]
    rows = join_model(lines, headers.select("_path", F.col("_first._at").alias("_header"), F.array(*places).alias("_places")), ["_path"]).where("_at != _header")
    value = lambda i: F.get("_fields", F.col("_places")[i] - 1)
    df = rows.select("file_name", "_path", "_at", value(0).cast("double").alias("x"), value(1).cast("double").alias("y"), value(2).cast("int").alias("label"))
    ranked = global_rank(df, [F.col("_path"), F.col("_at")], "row_no", within=["file_name"])
    return ranked.select("file_name", F.col("row_no").cast("int").alias("row_no"), "x", "y", "label")
