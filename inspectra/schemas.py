"""Explicit schemas of the input tables and of the published facts.

Raw text is always read as strings; parsing happens in ``functions`` so a bad
value becomes a NULL or a reject reason instead of a failed job.
"""

from pyspark.sql import types as T

S = T.StringType()

# The raw scrape log: eight report columns, four lineage columns, the feed
# ("live" or "history") and the line number inside the source file.
RAW_LOG = T.StructType([
    T.StructField("permit", S),
    T.StructField("establishment_name", S),
    T.StructField("address", S),
    T.StructField("inspection_date", S),
    T.StructField("inspection_type", S),
    T.StructField("food_or_retail", S),
    T.StructField("score", S),
    T.StructField("violations", S),
    T.StructField("scrape_date", S),
    T.StructField("page", S),
    T.StructField("table_no", S),
    T.StructField("source_file", S),
    T.StructField("feed", S),
    T.StructField("row_no", T.LongType()),
])

# Columns the cleaning job cannot work without.
RAW_REQUIRED = ["permit", "establishment_name", "address", "inspection_date",
                "inspection_type", "food_or_retail", "score", "violations",
                "scrape_date", "source_file", "feed", "row_no"]

VIOLATION_CODES = T.StructType([
    T.StructField("code", S),
    T.StructField("category", S),
    T.StructField("explanation", S),
])

ESTABLISHMENTS = T.StructType([
    T.StructField("permit", S),
    T.StructField("establishment_name", S),
    T.StructField("address", S),
    T.StructField("zip", S),
    T.StructField("est_type", S),
    T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
    T.StructField("inspections", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

GEOCODE_CACHE = T.StructType([
    T.StructField("permit", S),
    T.StructField("query", S),
    T.StructField("status", S),
    T.StructField("matched_address", S),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# The published facts: one row per cited code of a deduplicated report line.
FACTS = T.StructType([
    T.StructField("permit", S),
    T.StructField("establishment_name", S),
    T.StructField("address", S),
    T.StructField("inspection_date", T.DateType()),
    T.StructField("inspection_type", S),
    T.StructField("food_or_retail", S),
    T.StructField("score", T.DoubleType()),
    T.StructField("cited_code", S),
    T.StructField("scrape_date", T.DateType()),
    T.StructField("source_file", S),
    T.StructField("row_no", T.LongType()),
    T.StructField("category", S),
    T.StructField("explanation", S),
])

FACT_COLUMNS = [f.name for f in FACTS.fields]
