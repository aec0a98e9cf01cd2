"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from inspectra.session import scratch_dir

#: Words are runs of characters other than these six.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def table(spark, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files every executor can read, so a lost
    executor costs its running tasks only, and nothing is computed twice.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it per array element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def packed(df: DataFrame, **named: str | Column) -> DataFrame:
    """Whole rows in the column ``_row`` beside the named columns, so that no other name can clash."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.struct(F.lit(0))
    return df.select(row.alias("_row"), *[(F.col(f"`{c}`") if isinstance(c, str) else c).alias(n)
                                          for n, c in named.items()])


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The rows of ``packed`` again; ``added`` columns replace those of the same name."""
    own = [f.name for f in df.schema["_row"].dataType.fields if f.name not in added]
    return df.select(*[F.col(f"_row.`{c}`").alias(c) for c in own], *[c.alias(n) for n, c in added.items()])
