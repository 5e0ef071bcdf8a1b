"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before it wrote.  Documents with a toxic text go
first, then texts in no known language, then all but one of each group of near
copies.  The rest is mixed to the sources' target weights, which may repeat or
drop documents, and encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import byte_pairs, language, mixing, near_duplicates, toxicity
from cairn.session import bound_batches, scratch_path
from cairn.tables import read_table


def _kept(docs: DataFrame, judged: DataFrame, keep: Column) -> DataFrame:
    return judged.where(keep).select("_row.*").select(*docs.columns)


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows in one column beside those that a stage needs, so that no column of the input is overwritten."""
    bound_batches(docs.sparkSession)
    return docs.select(F.struct(*docs.columns).alias("_row"), *columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches 0.7; the scores are learned from ``labels``."""
    model = toxicity.learn_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return _kept(docs, toxicity.score_toxicity(_packed(docs, "text"), model), F.col("toxicity") < toxicity.THRESHOLD)


def remove_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a text or a letter; if no document names a language, nothing is dropped."""
    model = language.learn_from_documents(docs)
    if model is None:
        return docs
    return _kept(docs, language.predict_language(_packed(docs, "text"), model), F.col("lang_pred") != language.UNKNOWN)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _kept(docs, near_duplicates.drop_near_duplicates(_packed(docs, "doc_id", "text")), F.lit(True))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, from not at all to three times."""
    return _kept(docs, mixing.repeat_to_mix(_packed(docs, "doc_id", "text", "source")), F.lit(True))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text again."""
    bound_batches(spark)
    coded = byte_pairs.round_trip(docs.select("doc_id", "source", "text"), byte_pairs.default_definition(spark))
    return coded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the shared checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
