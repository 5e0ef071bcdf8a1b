"""Byte-level BPE encoding and decoding of whole texts, cut at forced boundaries.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be
merged, so every such place is a certain token boundary.  Texts are cut there,
each fragment is encoded on its own, and the results are concatenated.  Fragments
repeat far more often than texts do, so most are looked up instead of encoded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import read_table

# Fragments remembered in each Python worker.  Frequent ones come early; later ones are encoded whenever they occur.
REMEMBERED = 100_000
# Texts are encoded together up to about this size.
CHUNK_BYTES = 1 << 18
# How byte-level BPE splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level BPE vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """A 256 x 256 table: whether a cut between two neighbouring bytes leaves all tokens as they are.

    The pair must occur in no token.  Before white space that suffices.  Elsewhere
    the cut must also leave the split into words alone: not inside a character, not
    after white space (ASCII or the last byte of a longer character), and not before
    an apostrophe, which may begin a contraction.
    """
    cut = np.ones((256, 256), dtype=bool)
    for token in tokens:
        pair = np.frombuffer(token, dtype=np.uint8)
        cut[pair[:-1], pair[1:]] = False
    space = np.array([9, 10, 11, 12, 13, 32])
    elsewhere = np.setdiff1d(np.arange(256), space)
    cut[:, 0x80:0xC0] = False
    cut[:, ord("'")] = False
    cut[np.ix_(np.concatenate([space, np.arange(28, 32), np.arange(0x80, 256)]), elsewhere)] = False
    return cut


class BytePairs:
    """Encodes and decodes with one byte-level BPE vocabulary, given as the tokenizer's JSON text."""

    def __init__(self, definition: str):
        import tiktoken

        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only plain byte-level BPE vocabularies can be cut at byte pairs")
        alphabet = byte_alphabet()
        words = {i: bytes(map(alphabet.__getitem__, word)) for word, i in parts["model"]["vocab"].items()}
        ranks = {word: i for i, word in words.items()}
        merged = [ranks.get(b"".join(bytes(map(alphabet.__getitem__, half)) for half in (m.split(" ") if isinstance(m, str) else m)))
                  for m in parts["model"]["merges"]]
        if merged != sorted(merged, key=lambda i: -1 if i is None else i) or None in merged:
            raise ValueError("the ids of the vocabulary must follow the order of its merges")
        self.cut = forced_boundaries(list(words.values())).ravel()
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        words |= {i: word.encode("utf-8") for word, i in added.items()}
        self.words = [words.get(i, b"") for i in range(max(words) + 1)]
        self.added_ids = {x.encode("utf-8"): array("i", [i]).tobytes() for x, i in added.items()}
        # Added tokens are found in the text first; what stands between them is cut.
        longest_first = sorted(added, key=len, reverse=True)
        self.added = re.compile(b"(" + b"|".join(re.escape(x.encode("utf-8")) for x in longest_first) + b")") if added else None
        self.fragment_ids = tiktoken.Encoding("fragments", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        # Ids of fragments met so far, as 32-bit integers.
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """The token ids of each text, as 32-bit integers."""
        out, waiting, size = [], [], 0
        for text in texts:
            waiting.append(self.fragments(text))
            size += len(text)
            if size >= CHUNK_BYTES:
                out += self._look_up(waiting)
                waiting, size = [], 0
        return out + self._look_up(waiting)

    def fragments(self, text: bytes) -> list[bytes]:
        """The pieces of a text between its forced boundaries; an added token is a piece of its own."""
        if self.added is None or not self.added.search(text):
            return self._plain_fragments(text)
        return [x for i, part in enumerate(self.added.split(text))
                for x in ([part] if i % 2 else self._plain_fragments(part))]

    def _plain_fragments(self, text: bytes) -> list[bytes]:
        at = np.frombuffer(text, dtype=np.uint8).astype(np.intp)
        cuts = (np.flatnonzero(self.cut[(at[:-1] << 8) + at[1:]]) + 1).tolist()
        return [text[a:z] for a, z in zip([0, *cuts], [*cuts, len(text)])]

    def _look_up(self, texts: list[list[bytes]]) -> list[bytes]:
        known = self.known
        found = [list(map(known.get, text)) for text in texts]
        new = list({x for text, ids in zip(texts, found) if None in ids for x, i in zip(text, ids) if i is None})
        if new:
            fresh = {x: self.added_ids.get(x) or array("i", self.fragment_ids(x.decode("utf-8"))).tobytes() for x in new}
            if len(known) < REMEMBERED:
                known.update(fresh)
            found = [[fresh[x] if i is None else i for x, i in zip(text, ids)] if None in ids else ids
                     for text, ids in zip(texts, found)]
        return list(map(b"".join, found))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.words.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON text; it is read here and sent to the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(definition: str, text: Column) -> Column:
    """The token ids of every text as ``array<int>``; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = _loaded(definition)
        ids = pairs.encode(t.as_py().encode("utf-8") if t.is_valid else b"" for t in texts)
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def decode_column(definition: str, ids: Column) -> Column:
    """The text of every array of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        pairs = _loaded(definition)
        ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        ids = rows.flatten().to_numpy()
        return pa.array((pairs.decode(ids[a:z].tolist()) for a, z in zip([0, *ends], ends)), pa.string())

    return decode(ids)


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """Add ``ids``, the tokens of ``text``, and ``decoded``, the text that they give back."""
    encoded = documents.withColumn("ids", encode_column(definition, F.col("text")))
    return encoded.withColumn("decoded", decode_column(definition, F.col("ids")))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  A null text counts as empty.
    """
    return token_digests(read_table(spark, tables_dir, "documents"), default_definition(spark, tokenizer_path))


def default_definition(spark: SparkSession, tokenizer_path: str | None = None) -> str:
    return read_definition(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, the number of tokens, and SHA-256 of the ids joined by commas and of the decoded text."""
    both = round_trip(documents.select("doc_id", "text"), definition)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
