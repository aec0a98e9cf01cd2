"""From the raw scrape log to the published facts table.

Steps: type and clean every raw column, label each line valid or with a
reject reason, explode one row per cited code (a visit citing nothing keeps
one row with a NULL code), keep the first line per permit, date, type and
code in report order, then attach canonical names and code descriptions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import clean_text, codes_lenient, is_header_permit, mixed_date, row_order, valid_permit
from ..functions.dates import parse_date
from ..functions.inspection import digits_only, number, type_name

# Reject reasons in the order they are tested.
REASON_HEADER = "header"
REASON_BAD_PERMIT = "bad_permit"
REASON_BAD_DATE = "bad_date"
REASON_VALID = "valid"

# Columns of a cleaned report line (before the code explosion).
LINE_COLUMNS = ["permit", "establishment_name", "address", "inspection_date", "inspection_type",
                "food_or_retail", "score", "violations", "scrape_date", "page", "table_no",
                "source_file", "feed", "row_no"]


def reject_reason(raw: DataFrame):
    """Column naming why a raw line is dropped, or ``valid``."""
    return (F.when(is_header_permit("permit"), F.lit(REASON_HEADER))
            .when(~valid_permit("permit"), F.lit(REASON_BAD_PERMIT))
            .when(mixed_date("inspection_date").isNull(), F.lit(REASON_BAD_DATE))
            .otherwise(F.lit(REASON_VALID)))


def typed_lines(raw: DataFrame) -> DataFrame:
    """Every raw line typed and cleaned, with its reject reason and row order.

    Blank cells become NULL, dates are parsed, types named and scores made
    numeric. ``_ord`` orders lines: live before history, then scrape date,
    source file and line number. Text is cleaned once in a first projection
    and parsed in a second, so no cell is trimmed twice.
    """
    text = ["permit", "establishment_name", "address", "inspection_date", "inspection_type",
            "food_or_retail", "score", "violations", "scrape_date", "page", "table_no",
            "source_file", "feed"]
    cleaned = raw.select(*[clean_text(c).alias(c) for c in text], F.col("row_no"),
                         is_header_permit("permit").alias("_header"))
    parsed = cleaned.select(
        "permit", "establishment_name", "address",
        parse_date(F.col("inspection_date")).alias("inspection_date"),
        type_name(F.col("inspection_type")).alias("inspection_type"),
        "food_or_retail",
        number(F.col("score")).alias("score"),
        "violations",
        parse_date(F.col("scrape_date")).alias("scrape_date"),
        "page", "table_no", "source_file", "feed", "row_no", "_header")
    reason = (F.when(F.col("_header"), F.lit(REASON_HEADER))
              .when(~digits_only(F.col("permit")), F.lit(REASON_BAD_PERMIT))
              .when(F.col("inspection_date").isNull(), F.lit(REASON_BAD_DATE))
              .otherwise(F.lit(REASON_VALID)))
    return parsed.select(
        *[c for c in LINE_COLUMNS], reason.alias("reason"),
        row_order(F.col("feed"), F.col("scrape_date"), F.col("source_file"), F.col("row_no")).alias("_ord"))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Typed lines that pass validation (all-digit permit, parseable date), with ``_ord``.

    Typing happens in the scan stage, before any shuffle; the first shuffle
    is the deduplication's, after its map-side combine. Rows may carry an
    ``arrival`` column, which settles ties in report order.
    """
    keyed = (raw.withColumn("permit", clean_text("permit"))
             .withColumn("inspection_date", mixed_date("inspection_date")))
    valid = keyed.filter(digits_only(F.col("permit")) & F.col("inspection_date").isNotNull())
    arrival = [c for c in raw.columns if c == "arrival"]
    rest = ["establishment_name", "address", "food_or_retail", "violations", "page",
            "table_no", "source_file", "feed"]
    cleaned = valid.select("permit", "inspection_date", *[clean_text(c).alias(c) for c in rest],
                           clean_text("inspection_type").alias("inspection_type"),
                           clean_text("score").alias("score"),
                           clean_text("scrape_date").alias("scrape_date"), "row_no", *arrival)
    typed = cleaned.select(
        "permit", "establishment_name", "address", "inspection_date",
        type_name(F.col("inspection_type")).alias("inspection_type"), "food_or_retail",
        number(F.col("score")).alias("score"), "violations",
        parse_date(F.col("scrape_date")).alias("scrape_date"), "page", "table_no",
        "source_file", "feed", "row_no", *arrival)
    order = row_order(F.col("feed"), F.col("scrape_date"), F.col("source_file"), F.col("row_no"))
    for c in arrival:
        order = order.withField(c, F.col(c))
    return typed.withColumn("_ord", order)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, each with its reason."""
    return raw.withColumn("reason", reject_reason(raw)).filter(F.col("reason") != REASON_VALID)


def explode_codes(lines: DataFrame) -> DataFrame:
    """One row per cited code; a line citing nothing keeps one row with NULL code."""
    return lines.withColumn("cited_code", F.explode_outer(codes_lenient("violations")))


CITATION_KEYS = ["permit", "inspection_date", "inspection_type", "cited_code"]


def dedup_citations(rows: DataFrame) -> DataFrame:
    """The first row in report order per permit, date, type and code (NULLs equal).

    Written as ``min(struct(_ord, ...))`` per key rather than a ranking
    window: a task holds one row per key, and rows that are not dealt by
    visit yet combine before the shuffle. Ties in ``_ord`` are exact copies
    of one line; the remaining columns break them deterministically.
    """
    others = [c for c in rows.columns if c not in CITATION_KEYS and c != "_ord"]
    first = F.min(F.struct(F.col("_ord").alias("_ord"), *[F.col(c) for c in others])).alias("_first")
    picked = rows.groupBy(*CITATION_KEYS).agg(first)
    return picked.select(*[F.col(c) if c in CITATION_KEYS else F.col("_first." + c).alias(c) for c in rows.columns])


def canonical_names(rows: DataFrame, establishments: DataFrame) -> DataFrame:
    """Use the establishment dimension's name where the permit is known there."""
    dim = establishments.select(F.col("permit").alias("_dim_permit"),
                                F.col("establishment_name").alias("_dim_name"))
    joined = rows.join(dim, rows["permit"] == dim["_dim_permit"], "left")
    return (joined.withColumn("establishment_name",
                              F.when(F.col("_dim_permit").isNotNull(), F.col("_dim_name"))
                              .otherwise(F.col("establishment_name")))
            .drop("_dim_permit", "_dim_name"))


def describe_violations(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach category and explanation by exact code text; unknown codes get NULLs."""
    cat = codes.select(F.col("code").alias("_code"), "category", "explanation")
    return rows.join(cat, rows["cited_code"] == cat["_code"], "left").drop("_code")


# Report lines whose codes are exploded and compared in one task.
LINES_PER_TASK = 200_000


def by_visit(lines: DataFrame, count: int) -> DataFrame:
    """``count`` lines dealt by visit, to more tasks the more lines there are."""
    visit = ["permit", "inspection_date", "inspection_type"]
    tasks = count // LINES_PER_TASK
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(*visit)
    return lines.repartition(tasks, *visit)


def facts_with_order(raw: DataFrame, codes: DataFrame, establishments: DataFrame,
                     kept: tuple[str, ...] = (), stored: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The facts table plus ``_ord`` (report order) for downstream first/latest picks.

    ``kept`` names columns of the report line to carry along, ``page`` or ``table_no``.
    Lines are dealt by visit before their codes are exploded: each moves once,
    however many codes it cites, and no task that reads the log sorts it. The
    scrape date, file and line number move once, and ``_ord`` is put together from them.

    ``stored`` writes the deduplicated rows and reads them back, before names and
    descriptions are attached. Names then come last, so that what is derived from the
    facts without them needs no join with the establishments.
    """
    line = ["permit", "establishment_name", "address", "inspection_date", "inspection_type", "food_or_retail", "score"]
    valid = valid_lines(raw)
    order = valid.select("_ord.*").columns
    lines = by_visit(valid.select(*line, "violations", "_ord.*", *kept), raw.count()).withColumn("_ord", F.struct(*order))
    # What is carried along comes last, so that it never decides which of equal lines is the first.
    rows = explode_codes(lines).select(*line, "_ord", "cited_code", *kept)
    deduped = dedup_citations(rows).select("*", "_ord.scrape_date", "_ord.source_file", "_ord.row_no")
    if stored:
        facts = canonical_names(describe_violations(stored(deduped), codes), establishments)
    else:
        facts = describe_violations(canonical_names(deduped, establishments), codes)
    return facts.select(*schemas.FACT_COLUMNS, "_ord", *kept)


def raw_to_facts(raw: DataFrame, codes: DataFrame, establishments: DataFrame) -> DataFrame:
    """The published facts table (see ``schemas.FACTS``)."""
    return facts_with_order(raw, codes, establishments).select(*schemas.FACT_COLUMNS)


def rejected_counts(raw: DataFrame) -> DataFrame:
    """Rows per reason (``valid`` included), repeats counted."""
    return raw.select(reject_reason(raw).alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("row_count"))
