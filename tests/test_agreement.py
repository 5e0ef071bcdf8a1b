import itertools
import random

import pytest

from cairn.operators.agreement import pair_agreement


def by_listing_pairs(rows):
    a = b = both = n = 0
    for (x1, y1), (x2, y2) in itertools.combinations(rows, 2):
        a, b, both, n = a + (x1 == x2), b + (y1 == y2), both + (x1 == x2 and y1 == y2), n + 1
    chance = a * b / n if n else 0
    room = (a + b) / 2 - chance
    return (both - chance) / room if room else 1.0


def test_scores_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    groups = {"mixed": [(draw.randrange(4), draw.randrange(3)) for _ in range(80)], "same": [(i % 5, -i % 5 + 9) for i in range(40)],
              "all in one": [(1, 1)] * 5, "alone": [(1, 2)], "split": [(1, i) for i in range(6)], "apart": [(i, i) for i in range(6)]}
    rows = spark.createDataFrame([(g, a, b) for g, own in groups.items() for a, b in own], "g string, a int, b int")
    found = {r["g"]: r["score"] for r in pair_agreement(rows, "g", "a", "b").collect()}
    assert found == pytest.approx({g: by_listing_pairs(own) for g, own in groups.items()})
    assert found["same"] == found["apart"] == found["all in one"] == found["alone"] == 1.0
