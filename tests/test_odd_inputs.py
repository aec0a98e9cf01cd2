"""Hand-made rows for cases that are rare in ordinary tables."""

import datetime as dt
import os

from inspectra.operators import histories


def test_visit_detail_with_a_code_listed_twice(spark):
    visits = spark.createDataFrame([("1", 1, dt.date(2024, 1, 2), "1", 95.0, ["7", "60"])],
                                   "permit string, seq int, inspection_date date, inspection_type string, score double, "
                                   "codes array<string>")
    codes = spark.createDataFrame([("7", "a", "Cold food"), ("07", "a", "Cold food")],
                                  "code string, category string, explanation string")
    assert histories.visit_detail(visits, codes).first().details == ["Cold food", "Code 60"]
