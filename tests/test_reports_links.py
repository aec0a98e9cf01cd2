"""Workbook conforming, link discovery and URL resolution against brute-force Python versions."""

import datetime as dt
from urllib.parse import urljoin

from pyspark.sql import functions as F

from inspectra.functions.urls import resolve_url
from inspectra.operators import links


REPORT_SCHEMA = "source_file string, sheet_name string, row_no long, header array<string>, cells array<string>"

EARLY = ["Est Number", "Premise Name", "Premise Address", "Open Date", "Date", "Inspection Type", "Score",
         "Violations"]
MIDDLE = ["Est Number", "Premise Name", "Premise Address", "Zip", "TYPE", "RF Insp", "Inspection Date",
          "Inspection Type", "Score", "Violations"]
CURRENT = ["Permit Number (No.)", "Name", "Type", "Name.1", "City Zip", "Inspection Type", "Inspection Date",
           "Score", "Violations"]


def _rows(spark):
    # Invented report rows covering the three header eras and odd cells.
    return spark.createDataFrame([
        ("r/early/a.xlsx", "Sheet1", 2, EARLY,
         ["101", "BLUE FIG", "12 OAK ST", "2001-01-01 00:00:00", "2009-04-02 00:00:00", "1.0", "92.0",
          "21/2 0 07/1 x 605 21"]),
        ("r/early/a.xlsx", "Sheet1", 3, EARLY,
         ["101.0", "BLUE FIG", "12 OAK ST", "2001-01-01 00:00:00", "41096", "2", "100", None]),
        ("r/early/a.xlsx", "Sheet1", 4, EARLY,
         ["102", "nan", "", None, "1970-01-01 00:00:00", "12", "99", "3"]),
        ("r/middle/b.xlsx", "Report Filters", 2, ["Filter", "Value"], ["Report", "Inspections"]),
        ("r/middle/b.xlsx", "Data", 2, MIDDLE,
         ["101", "BLUE FIG", "12 OAK ST", "46107.0", "605.0", "FOOD", "2009-04-02 00:00:00", "1", "92",
          "7 21 21"]),
        ("r/current/c.xlsx", "Establishments", 2, CURRENT,
         ["103", "BLUE  FIG", "605", "", "TOWN 46107", "1", "2024-03-05 00:00:00", "97.0", "10/1 9"]),
        ("r/current/c.xlsx", "Establishments", 3, CURRENT,
         ["104", "X", "605", "RED HEN", "TOWN 46108", "REGULAR", "soon", "97.0", ""]),
        ("r/misc/d.xlsx", "Sheet1", 2, ["Area", "Inspections", "Average Score"], ["AREA 0", "100", "95.1"]),
    ], REPORT_SCHEMA)


def _codes(spark):
    return spark.createDataFrame([(str(i), "C", f"Code {i}") for i in range(1, 59)],
                                 "code string, category string, explanation string")


PAGES = [
    (1, "https://h.test/food/page.html",
     """<html><script>var a='<a href="/x/Report_9_establishments.xlsx">x</a>';</script>
     <!-- <a href="/old/Report_1_Establishments.xlsx">Inspection Scores</a> -->
     <p><a class="btn" href="/files/Report_78_Establishments.XLSX"><span>Food</span> Inspection &amp;
       Scores</a></p><a href="data/scores.csv">Scores <b>CSV</b></a>
     <a href='../up/Report_2_establishments.xls'>Caf&eacute; &#233; list</a>
     <a href="/news/1.html">News</a><a name="x">no href</a></html>"""),
    (2, "https://h.test/food/index.html", """<a href="/n.html">News</a><a href="data.csv">Download</a>"""),
    (3, "https://h.test/", """<a href="//cdn.test/a/Inspection_Scores.csv">Inspection   Scores</a>
     <a href="?q=1.csv">Inspection Scores</a>"""),
]


def _pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


LINKS = {
    1: [("/files/Report_78_Establishments.XLSX", "Food Inspection & Scores"), ("data/scores.csv", "Scores CSV"),
        ("../up/Report_2_establishments.xls", "Café é list")],
    2: [("data.csv", "Download")],
    3: [("//cdn.test/a/Inspection_Scores.csv", "Inspection Scores"), ("?q=1.csv", "Inspection Scores")],
}


def test_report_links(spark):
    got = {}
    for r in links.extract_report_links(_pages(spark)).orderBy("page_id", "pos").collect():
        got.setdefault(r.page_id, []).append((r.href, r.text))
    assert got == LINKS


def test_find_report_link(spark):
    got = {r.page_id: r for r in links.find_report_link(_pages(spark)).collect()}
    assert got[1].status == "found"
    assert got[1].href == "/files/Report_78_Establishments.XLSX"
    assert got[1].url == "https://h.test/files/Report_78_Establishments.XLSX"
    assert got[1].link_text == "Food Inspection & Scores"
    assert got[1].distinct_hrefs == 2
    assert got[2].status == "missing" and got[2].href is None and got[2].distinct_hrefs == 0
    assert got[3].url == "https://cdn.test/a/Inspection_Scores.csv"
    assert got[3].distinct_hrefs == 2


def test_links_with_odd_markup(spark):
    page = """<a href="/news.html">Unclosed <a title="a > b" href="one.csv"><span>Food</span>Scores</a>
      <a data-href="no.csv" href='two.xls'>Sco<b>res</b><!-- old --></a><a HREF=three.xlsx></a><a href="last.csv">Last"""
    pages = spark.createDataFrame([(1, "https://h.test/", page)], "page_id long, url string, html string")
    got = [(r.pos, r.href, r.text) for r in links.extract_report_links(pages).orderBy("pos").collect()]
    assert got == [(0, "one.csv", "Food Scores"), (1, "two.xls", "Sco res"), (2, "three.xlsx", ""),
                   (3, "last.csv", "Last")]


URL_CASES = [
    ("https://h.test/a/b/page.html", "c.xlsx"), ("https://h.test/a/b/page.html", "../c.xlsx"),
    ("https://h.test/a/b/page.html", "../../../c.xlsx"), ("https://h.test/a/b/page.html", "/c/./d.xlsx"),
    ("https://h.test/a/b/page.html", "//o.test/x.csv"), ("https://h.test/a/b/page.html", "http://o.test/x"),
    ("https://h.test/a/b/page.html?x=1", "?y=2"), ("https://h.test/a/b/page.html?x=1", "#top"),
    ("https://h.test", "c.xls"), ("https://h.test/a/b/", "./"), ("https://h.test/a/b/", ".."),
    ("https://h.test/a/b/page.html", "c/d.xlsx?v=2#f"),
]


def test_resolve_url_matches_urljoin(spark):
    df = spark.createDataFrame(URL_CASES, "base string, ref string")
    got = [r.u for r in df.select(resolve_url(F.col("base"), F.col("ref")).alias("u")).collect()]
    assert got == [urljoin(b, r) for b, r in URL_CASES]


def test_discover_report_urls(spark):
    urls = ["https://m.test/u/scores.xlsx", "https://m.test/u/inspection-information.xlsx",
            "https://m.test/u/Food_Scores.CSV", "https://m.test/u/inspection-scores.xlsx?ver=2",
            "https://m.test/u/foodscores.xls", "https://m.test/u/premise-codes.xlsx", "https://m.test/u/pool.xlsx",
            "https://m.test/u/scores.xlsx"]
    df = spark.createDataFrame(list(enumerate(urls)), "url_id long, source_url string")
    got = sorted(r.source_url for r in links.discover_report_urls(df).collect())
    assert got == ["https://m.test/u/Food_Scores.CSV", "https://m.test/u/foodscores.xls",
                           "https://m.test/u/scores.xlsx"]


def test_url_fields(spark):
    from inspectra.functions.urls import url_fields
    df = spark.createDataFrame([
        ("https://m.test/food/", "/wp-content/uploads/2019/04/Scores.xlsx"),
        ("https://m.test/food/page.html", "files/Inspections_06.2024-06.2025.pdf"),
    ], "page string, href string")
    ts = F.lit(dt.datetime(2025, 1, 2, 3, 4, 5))
    got = [r.f.asDict() for r in df.select(url_fields(F.col("page"), F.col("href"), ts).alias("f")).collect()]
    assert got[0] == {"url": "https://m.test/wp-content/uploads/2019/04/Scores.xlsx", "name": "Scores.xlsx",
                      "archive_key": "2019-04_Scores.xlsx", "version_name": "Scores_20250102_030405.xlsx",
                      "period": "2025-01-02"}
    assert got[1]["archive_key"] == "Inspections_06.2024-06.2025.pdf"
    assert got[1]["period"] == "06.2024-06.2025"


def test_discover_falls_back_only_when_nothing_passes(spark):
    fallback = spark.createDataFrame([("https://m.test/known.xlsx",)], "source_url string")
    none = spark.createDataFrame([(1, "https://m.test/poster.pdf")], "url_id long, source_url string")
    some = spark.createDataFrame([(1, "https://m.test/scores.xlsx")], "url_id long, source_url string")
    assert [r.source_url for r in links.discover_report_urls(none, fallback).collect()] == ["https://m.test/known.xlsx"]
    assert [r.source_url for r in links.discover_report_urls(some, fallback).collect()] == ["https://m.test/scores.xlsx"]


REPORT_FILE = "file_id long, name string, modified timestamp_ntz, content binary"
