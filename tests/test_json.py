"""Strict JSON validity and the raw order file readers."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import is_json_object, is_json_value
from shelfwise.operators.checks import validate_json_lines
from shelfwise.sources.raw_orders import read_order_json_arrays, read_order_json_lines

FILES = "file_id bigint, path string, order_date date, store_id string, layout string, body string"
DAY = dt.date(2025, 12, 9)


def test_validity_edge_cases(spark):
    cases = {
        '{"a":1}': True, '{"a":1},': False, "": False, "   ": False, '{"a":1}]': False, "1,0],[2": False,
        '{"a":': False, '"x"': True, " [1, 2] ": True, '{"a":1} {"b":2}': False, '{"a":01}': False,
        "null": True, "{'a':1}": False, "NaN": False, '\t{"a":1}\r': True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "l string")
    got = {r["l"]: r["v"] for r in df.select("l", is_json_value(F.col("l")).alias("v")).collect()}
    assert got == cases
    objects = {r["l"]: r["o"] for r in df.select("l", is_json_object(F.col("l")).alias("o")).collect()}
    assert objects['"x"'] is False and objects['{"a":1}'] is True


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES)


def test_lines_reader_and_validation(spark):
    # made-up raw order files for the test, with a trailing comma, a blank line and a cut line
    body = ('{"order_id": "O1", "store_id": "X", "sku_id": "SKU1", "quantity": 3, "order_timestamp": "t"}\n'
            '{"order_id": "O2", "sku_id": "SKU2", "quantity": "4", "promo_code": "P"},\n'
            "\n"
            '{"order_id": "O3", "quantity": 2.5}\n'
            '{"order_id": "O4", "sku_')
    files = _files(spark, [(1, "raw/orders/date=2025-12-09/store_id=ST1/orders.json", DAY, "ST1", "lines", body),
                           (2, "raw/orders/date=2025-12-09/store_id=ST2/orders.json", DAY, "ST2", "lines", '{"order_id": "O9"}\n')])
    recs = {r["line_no"]: r for r in read_order_json_lines(files).where("file_id = 1").collect()}
    assert sorted(recs) == [1, 4]
    assert recs[1]["store_id"] == "ST1" and recs[1]["quantity"] == 3
    assert recs[4]["sku_id"] is None and recs[4]["quantity"] is None
    checks = {r["file_id"]: r for r in validate_json_lines(files).collect()}
    assert (checks[1]["lines"], checks[1]["first_bad_line"], checks[1]["clean"]) == (5, 2, False)
    assert (checks[2]["lines"], checks[2]["first_bad_line"], checks[2]["clean"]) == (1, None, True)


def test_array_reader_rejects_partial_files(spark):
    good = '[\n  {\n    "order_id": "O1",\n    "sku_id": "SKU1",\n    "quantity": "2"\n  },\n  {\n    "order_id": "O2",\n    "quantity": 1\n  }\n]'
    cut = '[\n  {"order_id": "O1", "sku_id": "SKU1", "quantity": 2},\n  {"order_id": "O2"'
    mixed = '[{"order_id": "O1"}, 5]'
    files = _files(spark, [(1, "p1", DAY, "S1", "array", good), (2, "p2", DAY, "S1", "array", cut),
                           (3, "p3", DAY, "S1", "array", mixed), (4, "p4", DAY, "S1", "lines", good)])
    rows = read_order_json_arrays(files).collect()
    assert sorted((r["file_id"], r["position"], r["quantity"]) for r in rows) == [(1, 1, 2), (1, 2, 1)]
    # an array file read as lines yields no records rather than null-filled rows
    assert read_order_json_lines(files.where("file_id = 4")).count() == 0
