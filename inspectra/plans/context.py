"""Shared derivations for jobs over one data folder.

``Inspections`` builds the facts -> visits -> rollup chain once per job and
hands the same lazy DataFrames to every output that needs them, so Spark can
reuse exchanges within a plan. Jobs that derive many outputs from the facts
(publishing, audits) ask for ``materialise=True``: the facts are then
written once as Parquet to the session's checkpoint folder and every output reads its
columns of that copy, instead of recomputing the cleaning, which also cuts the lineage.
With ``names=False`` the copy is written before names are attached, for jobs that
read the facts without them: that join would move all facts once more.

Where the session names a folder of published facts or establishments, jobs
read the newest table there instead of deriving it again.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import cleaning, scoring, visits
from ..session import newest_folder, scratch_dir
from ..sources import Tables
from ..sources.tables import require_columns
from ..streaming import refresh

# Weights of visits count from this day. Another day would scale all weights of a permit alike,
# so the weighted score does not depend on it.
WEIGHT_DATE = "2020-01-01"

# Session settings: the folders that facts and the establishment dimension are published into.
PUBLISHED_FACTS = "inspectra.facts.dir"
PUBLISHED_ESTABLISHMENTS = "inspectra.establishments.dir"

# Subfolder in which the regular refresh keeps its snapshots.
PUBLISHED = "snapshots"


class Inspections:
    """Lazy facts, visits and score rollups over the tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str, half_life_days: float = scoring.HALF_LIFE_DAYS,
                 materialise: bool = False, names: bool = True):
        self.spark = spark
        self.materialise = materialise
        self.names = names
        self.tables = Tables(spark, base)
        self.half_life_days = half_life_days

    def _published(self, setting: str, name: str) -> str | None:
        """The newest published folder of a table, if the session names where they are."""
        root = self.spark.conf.get(setting, None)
        return newest_folder(self.spark, root, name) if root else None

    def _stored(self, df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_dir(self.spark, purpose)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store(self, *names: str) -> None:
        """Write these tables once; what is derived from them afterwards reads the copies."""
        for name in names:
            setattr(self, name, self._stored(getattr(self, name), name))

    @cached_property
    def raw(self) -> DataFrame:
        return self.tables.inspection_log

    @cached_property
    def codes(self) -> DataFrame:
        return self.tables.violation_codes

    @cached_property
    def establishments(self) -> DataFrame:
        """The dimension, with the columns and values of the newest published one where there is any."""
        path = self._published(PUBLISHED_ESTABLISHMENTS, "establishments")
        if not path:
            return self.tables.establishment_dim
        published = self.spark.read.parquet(path)
        require_columns(published, ["permit", "establishment_name"], "published establishments")
        old, new = self.tables.establishment_dim.alias("old"), published.alias("new")
        return old.join(new, "permit", "full").select("permit", *[
            (F.coalesce(f"new.{f.name}", f"old.{f.name}") if f.name in published.columns else F.col(f"old.{f.name}"))
            .cast(f.dataType).alias(f.name) for f in schemas.ESTABLISHMENTS.fields if f.name != "permit"])

    @cached_property
    def facts_ord(self) -> DataFrame:
        """Facts with the report-order column ``_ord``."""
        if path := self._published(PUBLISHED_FACTS, "facts"):
            return self.spark.read.parquet(path).select(*schemas.FACT_COLUMNS, "_ord")
        root = self.spark.conf.get(PUBLISHED_FACTS, None)
        if root and (facts := refresh.stored_facts(self.spark, os.path.join(root, PUBLISHED))) is not None:
            return facts
        if self.materialise and not self.names:
            return cleaning.facts_with_order(self.raw, self.codes, self.establishments,
                                             stored=lambda rows: self._stored(rows, "citations"))
        facts = cleaning.facts_with_order(self.raw, self.codes, self.establishments)
        return self._stored(facts, "facts") if self.materialise else facts

    @cached_property
    def facts(self) -> DataFrame:
        return self.facts_ord.drop("_ord")

    @cached_property
    def visits_ord(self) -> DataFrame:
        return visits.inspection_visits_with_order(self.facts_ord)

    @cached_property
    def visits(self) -> DataFrame:
        return self.visits_ord.drop("_ord")

    @cached_property
    def scored(self) -> DataFrame:
        return visits.scored_visits(self.visits)

    @cached_property
    def rollup(self) -> DataFrame:
        return scoring.score_rollup(self.visits_ord, self.half_life_days, as_of=F.lit(WEIGHT_DATE).cast("date"))

    @cached_property
    def eligible(self) -> DataFrame:
        return scoring.eligible_permits(self.rollup)

    @cached_property
    def reputation_gap(self) -> DataFrame:
        return scoring.reputation_gap(self.eligible, self.establishments)
