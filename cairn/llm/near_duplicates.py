"""Near-duplicate documents by MinHash signatures joined on their coordinates.

Documents with the same set of word shingles form a class.  Each class is posted
under every pair of coordinate and value of its signature.  Two classes that
agree in ``LEAST_MATCHES`` coordinates must meet under one of the shorter posting
lists, so each class skips its longest lists, and collisions are counted in full
only where two classes meet.  Links are confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.decisions import join_decisions
from cairn.llm.words import mix, word_hashes
from cairn.operators.components import connected_components
from cairn.session import cut
from cairn.tables import read_table

SHINGLE_WORDS = 5
# Links need 100 * shared shingles >= 75 * all shingles of the two sets.
SIMILAR_PERCENT = 75
COORDINATES = 64
# A pair at the similarity limit agrees in 48 of 64 coordinates on average, and in fewer than 32 once in 100,000 pairs.
LEAST_MATCHES = 32
# Members of one posting list, or of one group of candidates, that a task compares at a time.
BLOCK = 1024

_draw = np.random.default_rng(5)
_FACTORS = _draw.integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_PLACES = _draw.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted hashes of each text's distinct shingles, for chunks of texts in order.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    for first, last, words, counts in word_hashes(texts):
        n, width = len(words), SHINGLE_WORDS
        rolled = np.zeros(max(0, n - width + 1), dtype=np.uint64)
        for i, place in enumerate(_PLACES):
            rolled += words[i:i + len(rolled)] * place
        rolled = mix(rolled)
        sets, at = [], 0
        for count in counts.tolist():
            if count >= width:
                sets.append(np.unique(rolled[at:at + count - width + 1]))
            elif count:
                sets.append(mix(np.array([(words[at:at + count] * _PLACES[:count]).sum() + np.uint64(count)], dtype=np.uint64)))
            else:
                sets.append(np.empty(0, dtype=np.uint64))
            at += count
        yield sets


def _class_of(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set; sets are told apart by 64 bits."""
    return np.array([mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], dtype=np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(sets), COORDINATES), dtype=np.uint32)
    full = np.flatnonzero([len(s) for s in sets])
    if len(full):
        values = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])[:-1]])
        for k in range(COORDINATES):
            out[full, k] = np.minimum.reduceat((values ^ _SHIFTS[k]) * _FACTORS[k], starts)
    return out


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (a hash of the text), ``n_shingles``, ``class`` (null without words) and ``signature``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text")):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                marks = _signatures(sets).view(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(sets)), batch.column("print").slice(at, len(sets)), pa.array(sizes),
                    pa.array(_class_of(sets).view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * COORDINATES, pa.int32()), pa.array(marks.ravel())),
                ], ["doc_id", "print", "n_shingles", "class", "signature"])
                at += len(sets)

    return documents.select("doc_id", "text", F.xxhash64("text").alias("print")).mapInArrow(
        measure, "doc_id long, print long, n_shingles long, class long, signature array<int>")


def _spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect whatever the symmetric table ``alike`` connects, one fewer than the rows of each part."""
    root = np.arange(len(alike))
    links = []
    for i in range(1, len(alike)):
        others = np.flatnonzero(alike[i, :i])
        _, firsts = np.unique(root[others], return_index=True)
        for j in others[firsts]:
            if root[j] != root[i]:
                links.append((int(j), i))
                root[root == root[i]] = root[j]
    return links


def _matches(signatures: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(signatures), len(signatures)), dtype=np.uint8)
    for column in signatures.T:
        counts += column[:, None] == column[None]
    return counts


def _by_group(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The whole groups of rows that arrive in the order of ``key``."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        edges = [0, *(np.flatnonzero(batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]) + 1), len(batch)]
        for a, z in zip(edges, edges[1:]):
            part = batch.iloc[a:z]
            if rest and rest[0][key].iat[0] != part[key].iat[0]:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def _tiles(group: str, size: str) -> Column:
    """The tiles of a group in which a row meets all others: one for a small group, pairs of blocks for a large one."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        F.col(group), F.least(own, other), F.greatest(own, other)))


def candidate_links(classes: DataFrame) -> DataFrame:
    """``src`` and ``dst`` that connect all classes which agree in enough coordinates, directly or through others."""
    posts = classes.select("class", F.posexplode("signature")).select("class", F.xxhash64("pos", "col").alias("list"))
    lengths = posts.groupBy("list").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    longest = Window.partitionBy("class").orderBy(F.desc("length"), "list")
    short = (posts.join(lengths, "list").withColumn("place", F.row_number().over(longest))
             .where(F.col("place") >= LEAST_MATCHES))
    dealt = (short.join(classes.select("class", "signature"), "class")
             .select("class", "signature", F.explode(_tiles("list", "length")).alias("tile")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: set[tuple[int, int]] = set()
        for group in _by_group(batches, "tile"):
            if len(group) > 1:
                ids = group["class"].to_numpy()
                alike = _matches(np.stack(group["signature"].to_numpy())) >= LEAST_MATCHES
                found.update((int(ids[a]), int(ids[b])) for a, b in _spanning_links(alike))
            if len(found) > 100_000:
                yield pd.DataFrame(list(found), columns=["src", "dst"])
                found.clear()
        yield pd.DataFrame(list(found), columns=["src", "dst"])

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "src long, dst long")


def confirmed_links(documents: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``src`` and ``dst`` that connect the classes of each candidate group whose whole sets are similar enough.

    ``groups`` gives a ``component`` to each ``class`` that has a candidate.
    Small groups share a task; a large one is spread over pairs of blocks.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    placed = (groups.join(sizes, "component").join(classes.select("class", "rep"), "class")
              .select("class", F.col("rep").alias("doc_id"), "component", F.explode(_tiles("component", "size")).alias("tile")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text")):
                wanted = batch.column("class").slice(at, len(sets)).to_numpy(zero_copy_only=False)
                # An id may stand for several texts; only the one that formed the class counts.
                mine = np.flatnonzero(_class_of(sets).view(np.int64) == wanted)
                yield pa.RecordBatch.from_arrays([
                    batch.column("class").slice(at, len(sets)).take(pa.array(mine)),
                    batch.column("tile").slice(at, len(sets)).take(pa.array(mine)),
                    pa.array([sets[i].tobytes() for i in mine], pa.binary()),
                    pa.array(_signatures([sets[i] for i in mine]).view(np.int32).tolist(), pa.list_(pa.int32())),
                ], ["class", "tile", "shingles", "signature"])
                at += len(sets)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _by_group(batches, "tile"):
            group = group.drop_duplicates("class")
            ids, sets = group["class"].to_numpy(), [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
            links = similar_links(sets, _matches(np.stack(group["signature"].to_numpy())))
            if links:
                yield pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["src", "dst"])

    sets = documents.select(F.col("doc_id").alias("_id"), "text").join(placed, F.col("_id").eqNullSafe(F.col("doc_id")))
    return (sets.select("text", "class", "tile").mapInArrow(gather, "class long, tile long, shingles binary, signature array<int>")
            .repartition("tile").sortWithinPartitions("tile").mapInPandas(confirm, "src long, dst long"))


def similar_links(sets: list[np.ndarray], matches: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all similar sets.

    Pairs with enough signature matches are compared in full, the likeliest
    first, unless others connect them already.
    """
    a, b = np.nonzero(np.triu(matches >= LEAST_MATCHES, 1))
    sizes = np.array([len(s) for s in sets])
    alike = 100 * np.minimum(sizes[a], sizes[b]) >= SIMILAR_PERCENT * np.maximum(sizes[a], sizes[b])
    a, b = a[alike], b[alike]
    order = np.argsort(-matches[a, b].astype(np.int16), kind="stable")
    a, b = a[order], b[order]
    root, links = np.arange(len(sets)), []
    while len(a):
        for i, j in zip(a[:BLOCK].tolist(), b[:BLOCK].tolist()):
            if root[i] == root[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[j] - shared):
                links.append((i, j))
                root[root == root[j]] = root[i]
        # Near copies are soon connected, which settles most pairs at once.
        left = root[a[BLOCK:]] != root[b[BLOCK:]]
        a, b = a[BLOCK:][left], b[BLOCK:][left]
    return links


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    rows that carry it.  A text without words, null included, is a component of
    its own.  Repeated rows are alike in all columns.
    """
    prints = cut(fingerprints(documents))
    classes = cut(prints.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature")))
    links = cut(candidate_links(classes).distinct())
    ends = links.select(F.col("src").alias("class")).union(links.select("dst")).distinct()
    groups = cut(connected_components(ends, links, [], node_col="class"))
    similar = cut(confirmed_links(documents, classes, groups).distinct())
    joined = connected_components(groups.select("class"), similar, [], node_col="class").join(classes.select("class", "rep"), "class")
    smallest = joined.groupBy("component").agg(F.min("rep").alias("component_id"))
    members = joined.join(smallest, "component").select("class", "component_id")
    alone = classes.select("class", "rep").join(members, "class", "left").select(
        "class", F.coalesce("component_id", "rep").alias("component_id"))
    found = prints.drop("signature").join(alone, "class", "left").withColumn(
        "component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "print")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate component, and every row without words.

    The row with the smallest id stays; if that id repeats, one of its rows does.
    """
    found = cut(near_duplicates(documents).where("n_shingles > 0"))
    chosen = found.where("kept").groupBy("component_id").agg(F.min("print").alias("chosen"))
    judged = found.join(chosen.withColumnRenamed("component_id", "_c"), F.col("component_id").eqNullSafe(F.col("_c")))
    dropped = judged.where(~F.col("kept") | (F.col("print") != F.col("chosen"))).select("doc_id", "print").distinct()
    left = join_decisions(documents, dropped, "left_anti")
    repeated = found.groupBy("doc_id", "print").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("doc_id", "print")
    return join_decisions(left, repeated, "left_anti").unionByName(
        join_decisions(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
