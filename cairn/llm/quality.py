"""Quality rules that clean line by line before they judge a text.

Each line is held against rules for punctuation, navigation and boilerplate.
Lines that fail are removed, and a text that loses too much of itself is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.mixing import WORD
from cairn.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST = 0.4
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|•·›»→"
BOILERPLATE = (r"(?i)\b(all rights reserved|privacy policy|cookies?|terms of (use|service)|subscribe|newsletter|sign (up|in)|"
               r"log ?in|enable javascript|click here|read more|share (this|on)|powered by|released under|licen[cs]ed under|"
               r"back to top|skip to content|follow us|leave a comment|alle rechte vorbehalten|datenschutz|impressum|"
               r"tous droits réservés|mentions légales|todos los derechos reservados|política de privacidad)\b")
SPACE = r"[\x20\x09-\x0D]+"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def good_line(line: Column) -> Column:
    """Whether a line passes all rules; a line without words passes, as there is nothing to remove."""
    size = F.length(line)
    # Punctuation: signs strewn over the words, doubled exclamation, or a scrap without an end.
    strewn = _count(line, "#*$%&<>") * 12 > size
    shouted = (size - F.length(F.replace(line, F.lit("!!"), F.lit("")))) * 10 > size
    scrap = (size < 25) & ~line.rlike(r"[.!?…:;,\"”»)\]]\s*$")
    # Navigation: short items between separators.
    bars = _count(line, SEPARATORS)
    navigation = (bars >= 2) & (bars * 30 > size)
    boilerplate = (size <= 160) & line.rlike(BOILERPLATE)
    return ~line.rlike(r"[^\x20\x09-\x0D]") | ~(strewn | shouted | scrap | navigation | boilerplate)


def clean_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``clean_text``, the lines that pass the rules, and ``lost``, the share of characters removed (0 to 1).

    A null or empty text is cleaned to an empty one and has lost nothing.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    cleaned = documents.withColumn("clean_text", F.array_join(F.filter(F.split(whole, "\n"), good_line), "\n"))
    return cleaned.withColumn("lost", F.when(F.length(whole) > 0, 1 - F.length("clean_text") / F.length(whole)).otherwise(0.0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once however often the body or a later filter names it."""
    return F.transform(F.array(value), body)[0]


def _alike(items: Column, same: Callable[[Column, Column], Column]) -> Column:
    """The items of a sorted array that are the same as a neighbour."""
    beside = lambda x, i: F.coalesce(same(x, F.get(items, i)), F.lit(False))
    return F.filter(items, lambda x, i: beside(x, i - 1) | beside(x, i + 1))


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more, the first occurrence included."""
    # Windows are sorted by 33 bits of their hash with the position behind it; neighbours with equal bits are
    # candidates, and only those are compared as text.
    window = lambda i: (words[i], words[i + 1], words[i + 2])
    place = lambda key: key.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    keys = F.sort_array(F.transform(places, lambda i: F.shiftleft(F.xxhash64(*window(i)), 31).bitwiseOR(i.cast("long"))))
    near = lambda keys: _alike(keys, lambda a, b: F.shiftrightunsigned(a, 31) == F.shiftrightunsigned(b, 31))
    texts = lambda keys: F.sort_array(F.transform(near(keys), lambda key: F.struct(
        F.concat_ws(" ", *window(place(key))).alias("window"), place(key).alias("i"))))
    covered = lambda texts: F.flatten(F.transform(
        _alike(texts, lambda a, b: a["window"] == b["window"]), lambda t: F.array(t["i"], t["i"] + 1, t["i"] + 2)))
    return _let(keys, lambda k: _let(texts(k), lambda t: F.size(F.array_distinct(covered(t)))))


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("words"), repeated_words(words).alias("repeated")))
    return documents.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.words").cast("long"),
        "word_chars": F.length(F.regexp_replace(whole, SPACE, "")).cast("long"), "n_symbols": _count(whole, SYMBOLS).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.repeated").cast("long")}).drop("_counts")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's whole text, and whether it is kept.

    A text with fewer than 50 words, or with more than half of them in repeated
    windows, fails at once.  Any other is kept unless cleaning its lines takes
    more than ``MOST_LOST`` of its characters.
    """
    documents = clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("clean_text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return text_measures(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("lost") <= MOST_LOST)).alias("kept"), "lost")
