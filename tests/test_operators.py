"""Operators checked against brute-force versions on small rows built here (odd rows included)."""

from fractions import Fraction

import numpy as np
import pytest
from cairn.operators.dbscan import dbscan
from cairn.operators.splits import stratified_split
from cairn.sources.fasta import parsed_records
from cairn.sources.points import parse_point_lines


def test_point_lines_skip_malformed(spark):
    lines = [("f", 1, "1.0 2.0 "), ("f", 2, "3.5\t-4.25\r"), ("f", 3, "NaN NaN"), ("f", 4, "x y"),
             ("f", 5, "1 2 3"), ("f", 6, ""), ("f", 7, "# comment"), ("g", 1, "  7 8  ")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in parse_point_lines(df).collect())
    assert got == [("f", 1, 1.0, 2.0), ("f", 2, 3.5, -4.25), ("g", 1, 7.0, 8.0)]


def brute_dbscan(pts, eps, min_pts, inclusive):
    ids = sorted(pts)
    xy = np.array([pts[i] for i in ids])
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    nb = d <= eps if inclusive else d < eps
    core = nb.sum(1) >= min_pts
    comp = {}
    for i in range(len(ids)):
        if core[i] and i not in comp:
            stack, comp[i] = [i], i
            while stack:
                a = stack.pop()
                for b in np.nonzero(nb[a] & core)[0]:
                    if b not in comp:
                        comp[b] = i
                        stack.append(b)
    order = sorted(set(comp.values()))
    num = {c: k + 1 for k, c in enumerate(order)}
    out = {}
    for i, pid in enumerate(ids):
        if core[i]:
            out[pid] = num[comp[i]]
        else:
            cs = [num[comp[j]] for j in np.nonzero(nb[i] & core)[0]]
            out[pid] = min(cs) if cs else -1
    return out


@pytest.mark.parametrize("inclusive", [True, False])
def test_dbscan_matches_brute_force(spark, inclusive):
    rng = np.random.default_rng(3)
    pts = {}
    blobs = [(0, 0), (30, 0), (60, 60), (-40, 20)]
    for i in range(120):
        cx, cy = blobs[i % 4]
        pts[i + 1] = (round(cx + rng.normal(0, 4), 1), round(cy + rng.normal(0, 4), 1))
    pts[200] = pts[1]                         # a duplicate point
    pts[201], pts[202] = (100.0, 100.0), (105.0, 100.0)   # exactly eps apart
    pts.update({300 + k: (200.0 + 5.0 * k, -50.0) for k in range(30)})  # a long chain
    rows = [("a", k, float(x), float(y)) for k, (x, y) in pts.items()]
    df = spark.createDataFrame(rows, "file_name string, line_no int, x double, y double")
    got = {r["line_no"]: r["cluster"] for r in dbscan(df, ["file_name"], "line_no", ["x", "y"], 5.0, 3, inclusive).collect()}
    assert got == brute_dbscan(pts, 5.0, 3, inclusive)


def naive_merge(x, k, linkage):
    clusters = [[i] for i in range(len(x))]

    def dist(a, b):
        pa, pb = x[a], x[b]
        if linkage == "ward":
            ma, mb = pa.mean(0), pb.mean(0)
            return len(a) * len(b) / (len(a) + len(b)) * ((ma - mb) ** 2).sum()
        d = np.sqrt(((pa[:, None] - pb[None]) ** 2).sum(-1))
        return {"single": d.min(), "complete": d.max(), "average": d.mean()}[linkage]

    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                key = (round(dist(clusters[i], clusters[j]), 9), min(clusters[i]), min(clusters[j]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        _, i, j = best
        clusters[i] = sorted(clusters[i] + clusters[j])
        del clusters[j]
    clusters.sort(key=min)
    lab = np.zeros(len(x), int)
    for c, members in enumerate(clusters):
        lab[members] = c
    return lab


def test_fasta_records_and_headers(spark):
    # Made-up sequence files for the test: a preamble, CRLF ends, blank lines, '>' inside a header, no GN=.
    body = ("comment line\r\n>sp|X00001|DEMO_A Demo protein one OS=Examplea frigida OX=101 GN=demA PE=1 SV=2\r\n"
            "MKTAYIAK\r\n\r\nQRQISFVK\n>tr|X00002|DEMO_B Demo > protein OS=Examplea frigida OX=101 PE=4 SV=1\nMSLL\n"
            ">sp|X00003|DEMO_C Empty OS=Ex OX=102 GN=c PE=1 SV=1\n")
    files = spark.createDataFrame([("a.fasta", 101, body), ("empty.fasta", 7, "")],
                                  "file_name string, taxonomy_id bigint, body string")
    rows = {r["record_no"]: r for r in parsed_records(files).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["sequence"] == "MKTAYIAKQRQISFVK" and rows[1]["gene_name"] == "demA" and rows[1]["tax_id"] == "101"
    assert rows[2]["db"] is None and rows[2]["raw_header"].startswith("tr|X00002|DEMO_B Demo > protein")
    assert rows[2]["sequence"] == "MSLL" and rows[3]["sequence"] == ""


def test_stratified_split_exact_sizes(spark):
    rows = [(f"k{i}", i % 3 == 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "key string, label boolean")
    out = stratified_split(df, ["key"], "label", 42).collect()
    n = len(rows)
    test = [r for r in out if r["split"] == "test"]
    val = [r for r in out if r["split"] == "val"]
    assert len(test) == -(-n // 10)
    assert len(val) == -(-(n - len(test)) * 11 // 100)
    share = Fraction(sum(1 for r in rows if r[1]), n)
    assert abs(sum(1 for r in test if r["label"]) - share * len(test)) <= 1
