"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are how dense insults are, how near they stand to second
persons, and its rates of capitals, exclamation and obfuscated spelling.  Which
words and word beginnings count as insults is learned from the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.folds import bounded_sample, held_out
from cairn.llm.words import chunks, mix, span_hashes, spans, text_bytes
from cairn.session import cut
from cairn.tables import read_table

THRESHOLD = 0.7
# Labelled texts that a model is fitted on at most, chosen by the hash of their ids.
MOST_TEXTS = 20_000
# Words and word beginnings that a lexicon holds at most, the most telling first.
MOST_ENTRIES = 2_000
PREFIX_BYTES = (4, 5, 6)
# How surprising an entry's documents must be (G-statistic) before it counts.
EVIDENCE = 24.0
NEAR_WORDS = 6
# Second persons of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "usted", "ustedes", "ti", "tus")
FEATURES = ("lexicon_density", "lexicon_hits", "second_person", "capitals", "exclamation", "obfuscation",
            "hidden_lexicon_density")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 256)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_EXCLAIMS = np.zeros(256, dtype=bool)
_EXCLAIMS[[ord("!"), ord("?")]] = True
# Digits and signs that stand for letters in obfuscated spelling, and signs that only part the letters.
_STANDS_FOR = np.arange(256, dtype=np.uint8)
_STANDS_FOR[list(b"013457@$!")] = list(b"oieastasi")
_PARTS = np.zeros(256, dtype=bool)
_PARTS[list(b".*-_'~^")] = True


def _entries(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For every word its hash and those of its beginnings, one column each; 0 where a word is too short."""
    columns = [mix(span_hashes(data, starts, stops))]
    for n in PREFIX_BYTES:
        inside = starts + n <= stops
        column = mix(span_hashes(data, starts, np.where(inside, starts + n, starts)) + np.uint64(n))
        columns.append(np.where(inside, column, np.uint64(0)))
    return np.stack(columns, axis=1)


def _words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, stops = spans(_LETTER[data], cuts)
    return starts, stops, np.searchsorted(cuts, starts, side="right") - 1


def _word_hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode("utf-8"), dtype=np.uint8)
    return mix(span_hashes(data, np.array([0]), np.array([len(data)])))[0]


def text_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """The features of whole texts, in the order of ``FEATURES``; ``lexicon`` holds sorted entry hashes."""
    raw, at = text_bytes(texts)
    out = np.zeros((len(at) - 1, len(FEATURES)))
    persons = np.sort(np.array([_word_hash(w) for w in SECOND_PERSON], dtype=np.uint64))
    for first, last in chunks(at):
        data, cuts = raw[at[first]:at[last]], at[first:last + 1] - at[first]
        n = last - first
        starts, stops, text = _words(data, cuts)
        if not len(starts):
            continue
        entries = _entries(data, starts, stops)
        hit = np.isin(entries, lexicon).any(axis=1)
        words = np.bincount(text, minlength=n)
        hits = np.bincount(text[hit], minlength=n)
        # A hit counts as aimed at someone if a second person stands within a few words of it.
        person = np.flatnonzero(np.isin(entries[:, 0], persons))
        aimed = np.flatnonzero(hit)
        if len(person) and len(aimed):
            after = np.searchsorted(person, aimed).clip(0, len(person) - 1)
            near = np.zeros(len(aimed), dtype=bool)
            for other in (person[after], person[np.maximum(after - 1, 0)]):
                near |= (np.abs(other - aimed) <= NEAR_WORDS) & (text[other] == text[aimed])
            aimed = aimed[near]
        else:
            aimed = aimed[:0]
        size = np.maximum(np.diff(cuts), 1)
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])
        masked, hidden = _obfuscated(data, cuts, lexicon)
        some = np.maximum(words, 1)
        out[first:last] = np.stack([
            hits / some, np.log1p(hits), np.bincount(text[aimed], minlength=n) / some, total(_CAPITAL[data]) / size,
            total(_EXCLAIMS[data]) / size, masked / some, hidden / some], axis=1)
    return out


def _obfuscated(data: np.ndarray, cuts: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words with a digit or sign between letters, and those that spell an insult once it is undone."""
    n = len(cuts) - 1
    plain = _LETTER[data]
    odd = (_STANDS_FOR[data] != np.arange(256, dtype=np.uint8)[data]) | _PARTS[data]
    starts, stops = spans(plain | odd, cuts)
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = odd[1:-1] & plain[:-2] & plain[2:]
    seen = np.concatenate([[0], np.cumsum(inner)])
    mixed = seen[stops] > seen[starts]
    starts, stops = starts[mixed], stops[mixed]
    text = np.searchsorted(cuts, starts, side="right") - 1
    if not len(starts):
        return np.zeros(n), np.zeros(n)
    # The words again without the signs that part letters, and with letters for the rest.
    keep = ~_PARTS[data]
    place = np.concatenate([[0], np.cumsum(keep)])
    found = np.isin(_entries(_STANDS_FOR[data[keep]], place[starts], place[stops]), lexicon).any(axis=1)
    return np.bincount(text, minlength=n), np.bincount(text[found], minlength=n)


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of the words and beginnings that mark toxic texts, from the columns ``text`` and ``label``.

    Entries are weighed by the number of texts that hold them.  The driver
    receives at most ``MOST_ENTRIES`` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch.column("text"))
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            seen, toxic = [], []
            for first, last in chunks(at):
                data, cuts = raw[at[first]:at[last]], at[first:last + 1] - at[first]
                starts, stops, text = _words(data, cuts)
                entries, edges = _entries(data, starts, stops), np.searchsorted(text, np.arange(last - first + 1))
                for i in range(last - first):
                    own = np.unique(entries[edges[i]:edges[i + 1]])
                    seen.append(own)
                    toxic.append(np.full(len(own), labels[first + i]))
            if seen:
                found, where = np.unique(np.concatenate(seen), return_inverse=True)
                n = np.bincount(where, minlength=len(found))
                bad = np.bincount(where, weights=np.concatenate(toxic), minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(bad)], ["entry", "n", "toxic"])

    sizes = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    if not sizes["toxic"] or sizes["toxic"] == sizes["n"]:
        return np.empty(0, dtype=np.uint64)
    share = sizes["toxic"] / sizes["n"]
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    clean = F.col("n") - F.col("toxic")
    evidence = 2 * (term(F.col("toxic"), F.col("n") * share) + term(clean, F.col("n") * (1 - share)))
    found = (labelled.select("text", "label").mapInArrow(count, "entry long, n long, toxic long")
             .where("entry != 0").groupBy("entry").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") > 0.6 * F.col("n")).withColumn("evidence", evidence)
             .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "entry").limit(MOST_ENTRIES).toPandas())
    return np.sort(found["entry"].to_numpy(dtype=np.int64).view(np.uint64))


def features_column(text: Column, lexicon: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        values = text_features(texts, lexicon)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel()))

    return array_to_vector(features(text))


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, the trees, and the calibrated chance at rising values of what the trees say."""

    lexicon: np.ndarray
    trees: GBTClassificationModel
    margins: list[float]
    chances: list[float]


def fit_toxicity(labelled: DataFrame, trees: int = 20, depth: int = 3, seed: int = 7) -> ToxicityModel | None:
    """Fit on ``text`` and ``label`` (0 or 1); None if one of the two labels is missing.

    Four fifths of the rows grow the trees and the rest calibrate them; too few
    rows for that do both.
    """
    lexicon = learn_lexicon(labelled)
    rows = labelled.select(F.col("label").cast("double").alias("label"), features_column(F.col("text"), lexicon).alias("features"),
                           (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("calibrates")).persist()
    parts = {r["calibrates"]: r for r in rows.groupBy("calibrates").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).collect()}
    if not sum(r["toxic"] for r in parts.values()) or not sum(r["clean"] for r in parts.values()):
        rows.unpersist()
        return None
    enough = len(parts) == 2 and all(min(r["toxic"], r["clean"]) >= 50 for r in parts.values())
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, maxBins=64, minInstancesPerNode=5).fit(
        rows.where("not calibrates") if enough else rows)
    said = grown.transform(rows.where("calibrates") if enough else rows).select("label", _margin().alias("margin"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="label").fit(said)
    rows.unpersist()
    return ToxicityModel(lexicon, grown, [float(x) for x in curve.boundaries], [float(x) for x in curve.predictions])


def _margin() -> Column:
    return vector_to_array("rawPrediction")[1]


def _calibrated(margin: Column, model: ToxicityModel) -> Column:
    """The calibrated chance, interpolated between the curve's points."""
    at, chance = model.margins, model.chances
    points = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(p).alias("p"), F.lit(q).alias("q"))
                       for a, b, p, q in zip(at, at[1:], chance, chance[1:]) if b > a])
    inside = F.filter(points, lambda s: (s["a"] <= margin) & (margin <= s["b"]))[0] if len(at) > 1 else None
    out = F.when(margin <= at[0], F.lit(chance[0])).when(margin >= at[-1], F.lit(chance[-1]))
    if inside is None:
        return out
    return out.otherwise(inside["p"] + (inside["q"] - inside["p"]) * (margin - inside["a"]) / (inside["b"] - inside["a"]))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the chance that a text is toxic.

    A null text counts as empty and is scored like any other.  Without a model
    every text gets 0.
    """
    if model is None:
        return documents.withColumn("toxicity", F.lit(0.0))
    made = ["features", "rawPrediction", "probability", "prediction"]
    kept = documents.select(F.struct(*documents.columns).alias("_row"), features_column(F.col(text), model.lexicon).alias("features"))
    scored = model.trees.transform(kept).withColumn("_margin", _margin()).drop(*made)
    return scored.select("_row.*", _calibrated(F.col("_margin"), model).alias("toxicity"))


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from a bounded sample of the labelled documents that are not held out.

    The sample holds at most ``MOST_TEXTS`` ids, so it is sent to the documents
    and no other text is moved; the chosen texts are written once for all passes.
    """
    usable = labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    sample = bounded_sample(usable, ["doc_id"], MOST_TEXTS)
    chosen = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    return fit_toxicity(cut(chosen.select("text", "label")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document's whole text, learned from the labelled documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_from_labels(documents, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
