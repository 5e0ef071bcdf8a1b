"""The income survey files: comma-and-blank separated text without a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cairn.operators.ranking import global_rank

# Survey columns in file order with their types.
SURVEY_COLUMNS = [
    ("age", "int"), ("workclass", "string"), ("fnlwgt", "bigint"), ("education", "string"),
    ("education_num", "int"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("race", "string"), ("sex", "string"), ("capital_gain", "bigint"),
    ("capital_loss", "bigint"), ("hours_per_week", "int"), ("native_country", "string"), ("income", "string"),
]
TEXT_SCHEMA = StructType([StructField(name, StringType(), True) for name, _ in SURVEY_COLUMNS])


def read_survey_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Read survey files ``{source: path}`` into ``source, row_no, <15 typed columns>``.

    The schema is declared, so the first line is data, not a header.  A comma
    separates fields and the blank after it stays part of string values, as in
    the original files; numbers are read with blanks ignored.  An empty or
    all-blank field is null.  ``row_no`` is the 1-based line number in the file.
    """
    frames = []
    for source, path in files.items():
        raw = (spark.read.schema(TEXT_SCHEMA).option("sep", ",").option("header", False)
               .option("quote", "\u0000").option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE").csv(path))
        frames.append(raw.select(
            F.lit(source).alias("source"),
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_blk"),
            F.monotonically_increasing_id().alias("_mid"), *[F.col(n) for n, _ in SURVEY_COLUMNS]))
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    typed = [
        (F.when(F.trim(F.col(n)) == "", F.lit(None)).otherwise(F.col(n)) if t == "string"
         else F.expr(f"try_cast(trim({n}) as {t})")).alias(n)
        for n, t in SURVEY_COLUMNS
    ]
    ranked = global_rank(df, [F.col("_blk"), F.col("_mid")], "row_no", within=["source", "_file"])
    return ranked.select("source", F.col("row_no").cast("long").alias("row_no"), *typed)
