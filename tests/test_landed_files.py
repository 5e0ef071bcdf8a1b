import pytest
from pyspark.sql import functions as F

from cairn.session import scratch_path
from cairn.sources.json_pages import flatten_results, parse_pages
from cairn.sources.points import read_labeled_points


def test_each_file_s_own_header_decides(spark):
    folder = scratch_path(spark, "labelled")
    files = {"a": "X,Y,Cluster\n1.5,2,3\n\n4,5,6", "b": 'label,note,y,x\n3,"a, b",2,1.5', "c": "x,y,other,more\n7,8,9,0"}
    for name, text in files.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/file_name={name}")
    found = read_labeled_points(spark, folder, "*.txt").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 1.5, 2.0, 3), ("a", 2, 4.0, 5.0, 6), ("b", 1, 1.5, 2.0, 3), ("c", 1, 7.0, 8.0, 9)]
    spark.createDataFrame([("x,y\n1,2",)], "value string").coalesce(1).write.text(f"{folder}/file_name=d")
    with pytest.raises(ValueError, match="three columns"):
        read_labeled_points(spark, folder, "*.txt")


def test_a_page_is_one_whole_object(spark):
    bodies = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1}] junk': False, '{"a":1},{"a":2}': False, '{"a":1,"a":2}': True, '{"a":1': False,
              "[1]": False, "7": False, "": False, None: False, '{"a":1} {"b":2}': False, "{}": True}
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r["body"]: r["valid"] for r in parse_pages(pages).select("body", "valid").collect()} == bodies
    page = spark.createDataFrame([("u", '{"results":[], "results":[{"primaryAccession":"P1"}]}')], "page_url string, body string")
    assert flatten_results(page).select("accession").collect() == [("P1",)]
