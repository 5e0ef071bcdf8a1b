"""Runs of repeated words, against a search over all periods.  All texts are made up for the tests."""

import hashlib
import random

from cairn.llm.periodic_runs import periodic_runs, run_digests


def all_runs(words):
    """Every run as (start, length, period), by trying each period in turn."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(7)
    texts = ["", None, " \n\t ", "one", "ho " * 5, "ho " * 6, "Ho ho " * 6, "a b a b a b a", "a b a b a b a b", "é x é x " * 4, "la " * 4000]
    for _ in range(400):
        words = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(1, 60))]
        if draw.random() < 0.5:
            at = draw.randrange(len(words))
            period = 1 + (len(words) - at) // draw.randint(3, 10)
            words = words[:at] + [words[at + i % period] for i in range(len(words) - at)]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words) + draw.choice(["", " "]))
    return texts


def test_runs_equal_those_of_a_search_over_all_periods(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic_runs(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == collapsed(words, runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (tuple(found[i]["best"]) if found[i]["best"] else None) == best


def test_digests_describe_the_runs(spark):
    documents = spark.createDataFrame([(1, "x " + "a b " * 5), (1, "x " + "a b " * 5), (None, None)], "doc_id long, text string")
    rows = run_digests(documents).collect()
    empty = hashlib.sha256(b"").hexdigest()
    twice = (1, 1, 1, 10, 2, 5000, hashlib.sha256(b"1,10,2\n").hexdigest(), hashlib.sha256(b"x a b").hexdigest())
    assert sorted(map(tuple, rows), key=str) == [twice, twice, (None, 0, None, None, None, None, empty, empty)]
    assert run_digests(documents.where("false")).collect() == []
    assert run_digests(documents).dtypes[1:6] == [(c, "bigint") for c in ("n_runs", "start", "length", "period", "exponent_milli")]
