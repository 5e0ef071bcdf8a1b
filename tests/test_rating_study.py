from fractions import Fraction

import numpy as np
import pytest

from cairn.operators import splits


@pytest.mark.parametrize("times", [[5] * 10, [None] * 9 + [3], [None, None, 1, 2, 2, 2, 2, 2, 9, 10 ** 15], [-7, 3], []])
def test_temporal_split_takes_the_first_rows(spark, times):
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "t long, i int")
    got = splits.temporal_split(frame, ["t", "i"], Fraction(4, 5)).collect()
    ordered = sorted(range(len(times)), key=lambda i: (times[i] is not None, times[i] or 0, i))
    first = set(ordered[:len(times) * 4 // 5])
    assert {r["i"] for r in got if r["split"] == "train"} == first and len(got) == len(times)
