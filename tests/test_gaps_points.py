"""Coverage gaps, violation points and PDF reports on made-up rows."""

import datetime as dt

from inspectra.operators import insights, links


def test_gaps_between_visits(spark):
    days = ["2024-03-04", "2024-03-13", "2024-03-13", "2024-03-20", "2024-03-28"]
    facts = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "inspection_date date")
    got = [tuple(map(str, r)) for r in insights.coverage_gaps(facts).orderBy("gap_start").collect()]
    assert got == [("2024-03-05", "2024-03-12", "8"), ("2024-03-21", "2024-03-27", "7")]
    assert insights.coverage_gaps(facts.limit(1)).count() == 0


def test_points_per_citation(spark):
    day = dt.date(2024, 1, 2)
    lines = spark.createDataFrame([
        ("1", day, "REGULAR", "07/2 9 9/3 9/5"), ("1", day, "REGULAR", "7/1"), ("1", day, None, "7/2x 60/4 0/1 x/1"),
        ("1", day, None, "7"), ("2", day, "REGULAR", "9/1/2 9/1234"), ("2", day, "REGULAR", None)],
        "permit string, inspection_date date, inspection_type string, violations string")
    codes = spark.createDataFrame([("7",), ("9",), ("10",)], "code string")
    got = {r.code: tuple(r)[1:] for r in insights.violation_points(lines, codes).collect()}
    assert got == {"7": (2, 1, 2, 2.0), "9": (2, 1, 5, 5.0)}


def test_first_pdf_report_of_a_page(spark):
    at = dt.datetime(2025, 2, 3, 4, 5, 6)
    pages = spark.createDataFrame([
        (1, "https://x.org/a/b.html", at, '<a href="x.pdf">food</a><a href="../Food-06.2024-06.2025.pdf">r</a>'
                                          '<a href="food2.pdf">r</a>'),
        (2, "https://x.org/", at, '<a href="Retail.PDF">r</a><!-- <a href="food.pdf">r</a> -->'),
        (3, "https://x.org/", at, "<a href='/INSPECTION.list.pdf'></a>"), (4, "https://x.org/", at, None)],
        "page_id long, url string, fetched_at timestamp, html string")
    got = {r.page_id: tuple(r)[1:] for r in links.find_pdf_report(pages).collect()}
    assert got[1] == ("../Food-06.2024-06.2025.pdf", "https://x.org/Food-06.2024-06.2025.pdf",
                      "Food-06.2024-06.2025.pdf", "06.2024-06.2025", "Food-06.2024-06.2025_20250203_040506.pdf")
    assert got[3][2:] == ("INSPECTION.list.pdf", "2025-02-03", "INSPECTION.list_20250203_040506.pdf")
    assert got[2] == got[4] == (None,) * 5
