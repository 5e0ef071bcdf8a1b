"""Landed FASTA files, one row per file, split into records without any shuffle.

Each file is a single row, so its records are cut out with built-in array
functions inside that row: the body is split at every line that starts with
``>`` (after outer blanks), the first line of each piece is the header and the
remaining non-empty lines, stripped and concatenated, are the sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.fasta_header import parse_header

LINE_END = r"[ \t\r]+$"


def fasta_records(files: DataFrame, name_col: str = "file_name", taxon_col: str = "taxonomy_id",
                  body_col: str = "body") -> DataFrame:
    """``file_name, taxonomy_id, record_no, header, sequence`` for every record of every file.

    Lines before the first header are skipped and an empty file has no
    records; LF and CRLF line ends and blank lines do not matter.  A header may
    itself contain ``>``.
    """
    pieces = F.split(F.concat(F.lit("\n"), F.col(body_col)), r"\n[ \t]*>")
    exploded = files.select(F.col(name_col).alias("file_name"), F.col(taxon_col).alias("taxonomy_id"),
                            F.posexplode(pieces).alias("record_no", "_piece")).where(F.col("record_no") > 0)
    lines = F.split(F.col("_piece"), "\n")
    seq_lines = F.transform(F.slice(lines, 2, 1 << 30),
                            lambda s: F.regexp_replace(s, r"^[ \t]+|[ \t\r]+$", ""))
    return exploded.select(
        "file_name", "taxonomy_id", F.col("record_no").cast("int").alias("record_no"),
        F.regexp_replace(F.get(lines, 0), LINE_END, "").alias("header"),
        F.array_join(F.filter(seq_lines, lambda s: s != ""), "").alias("sequence"),
    )


def parsed_records(files: DataFrame) -> DataFrame:
    """FASTA records with their ten parsed header fields (see ``parse_header``)."""
    rec = fasta_records(files)
    return rec.select("file_name", "taxonomy_id", "record_no", *parse_header("header"), "sequence")
