"""Column functions on small hand-made cases, including odd values."""

import pytest
from pyspark.sql import functions as F

from inspectra.functions import (clean_text, code_number, codes_lenient, codes_strict, diverging_scale,
                                 haversine_miles, inspection_type, mixed_date,
                                 score_band, to_id, to_number, valid_permit, zip5)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_col(spark, ["  a b ", "nan", "NAN", "None", "NaT", "<NA>", "", "\t x\n", None], clean_text)
    assert got == ["a b", None, "NAN", None, None, None, None, "x", None]


def test_mixed_date(spark):
    got = one_col(spark, ["05-Mar-2024", "2024-03-05", "2024-03-05 00:00:00", "3/5/2024", "2024-02-30",
                          "soon", None, " 05-MAR-2024 "], mixed_date)
    assert [str(x) if x else None for x in got] == ["2024-03-05"] * 4 + [None, None, None, "2024-03-05"]


def test_inspection_type(spark):
    got = one_col(spark, ["1", "2.0", "12", " regular ", "3", "", None, "Followup", "1.9"], inspection_type)
    assert got == ["REGULAR", "FOLLOWUP", "TYPE_12", "REGULAR", "COMPLAINT", None, None, "FOLLOWUP", "REGULAR"]


def test_numbers_and_ids(spark):
    assert one_col(spark, ["92", "92.0", "0", None, "nan", "Score", " 101 "], to_number) == \
        [92.0, 92.0, 0.0, None, None, None, 101.0]
    assert one_col(spark, ["123.0", "123", "x", None], to_id) == ["123", "123", None, None]
    assert one_col(spark, ["123", " 123 ", "123.0", "Permit #", None, "nan"], valid_permit) == \
        [True, True, False, False, False, False]


def test_codes(spark):
    assert one_col(spark, ["21/2 0 07/1 x"], codes_lenient) == [["21", "07", "x"]]
    assert one_col(spark, ["21/2 0 07/1 x 605 21", "00 000", None], codes_strict) == \
        [["21", "7", "605", "21"], [], None]
    assert one_col(spark, ["  ", "1  2"], codes_lenient) == [[], ["1", "2"]]
    assert one_col(spark, ["07", "7.0", "x", None], code_number) == ["7", "7", None, None]


def test_zip5(spark):
    assert one_col(spark, ["12345.0", "TOWN 12345", "123", None], zip5) == ["12345", "12345", None, None]


def test_scales(spark):
    assert one_col(spark, [97.0, 96.9, 90.0, 89.9, None], score_band, "double") == ["good", "ok", "ok", "bad", ""]
    got = one_col(spark, [80.0, 92.0, 96.0, 98.0, None, 120.0],
                  lambda c: diverging_scale(c, 88.0, 96.0, 100.0), "double")
    assert got == [0.0, 0.25, 0.5, 0.75, None, 1.0]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    miles = df.select(haversine_miles("a", "b", "c", "d")).first()[0]
    assert miles == pytest.approx(69.094, abs=1e-3)
