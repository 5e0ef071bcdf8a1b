"""The pipe-separated Latin-1 film file whose trailing flag columns are named by a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

LEADING = [("movie_id", LongType()), ("movie_title", StringType()), ("release_date", StringType()),
           ("video_release_date", StringType()), ("imdb_url", StringType())]


def lookup_schema(genre_lookup: DataFrame) -> StructType:
    """The film file schema: five leading columns, then one int flag column per genre ordered by position.

    The lookup holds one row per genre (a few dozen at most), so it is
    collected to build the schema.
    """
    genres = [r["genre"] for r in genre_lookup.orderBy("position").select("genre").collect()]
    return StructType([StructField(n, t, True) for n, t in LEADING] + [StructField(g, IntegerType(), True) for g in genres])


def read_film_file(spark: SparkSession, path: str, genre_lookup: DataFrame) -> DataFrame:
    """Read the film file (no header, ``|``-separated, ISO-8859-1) with flag columns named by genre."""
    schema = lookup_schema(genre_lookup)
    return (spark.read.schema(schema).option("sep", "|").option("header", False).option("encoding", "ISO-8859-1")
            .option("quote", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def genre_flags_long(films: DataFrame, genre_columns: list[str]) -> DataFrame:
    """``movie_id, movie_title, genre, flag``: one row per film and named genre column."""
    stack = F.explode(F.array(*[F.struct(F.lit(g).alias("genre"), F.col(f"`{g}`").alias("flag")) for g in genre_columns]))
    return films.select("movie_id", "movie_title", stack.alias("_g")).select("movie_id", "movie_title", "_g.genre", "_g.flag")
