"""Line deduplication by a line's frequency within its site.

A line that a large share of a site's pages carry is boilerplate: menus, notices, footers. The
same line on a few pages of a large site is text. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.session import small_side, stage

#: Share of a site's pages from which on a line is boilerplate. A few pages are weak evidence, so
#: at least this many must carry it, or this share of a site's pages if that is fewer.
RATIO = 0.01
LEAST_PAGES = 5
SMALL_SITE_RATIO = 0.75


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _line_key(line: Column) -> Column:
    """Lines count as equal if they differ only in white space at the ends."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r\v\f")))


def boilerplate(docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Boilerplate lines of each site: ``source`` and ``lines``, the keys of its lines.

    A site has at most (mean lines per page) / ``ratio`` of them, however many pages it has.
    Pages with the same lines count as one: copies of a text say nothing about which of its
    lines are boilerplate. Copies, and then equal lines, are merged where they are read before
    anything is shuffled, so a site with most of the pages costs no more than others.
    """
    keys = F.array_distinct(F.transform(_lines("text"), _line_key))
    filled = stage(docs.where("text is not null and source is not null")
                   .select("source", keys.alias("keys")).distinct(), "line-dedup")
    pages = filled.groupBy("source").agg(F.count("*").alias("pages"))
    seen = (filled.select("source", F.explode("keys").alias("line"))
            .where(F.col("line") != _line_key(F.lit("")))
            .groupBy("source", "line").agg(F.count("*").alias("seen")).where("seen > 1"))
    fewest = F.least(F.lit(least_pages), SMALL_SITE_RATIO * F.col("pages"))
    return (stage(seen.join(small_side(stage(pages, "line-dedup")), "source")
                  .where((F.col("seen") > ratio * F.col("pages")) & (F.col("seen") >= fewest)), "line-dedup")
            .groupBy("source").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Documents without the boilerplate lines of their site.

    ``docs`` has ``text`` and ``source``, the site. Returns the same rows and columns with the
    shortened ``text``; the order of the other lines stays. A line goes if more than ``ratio``
    of its site's pages carry it, and at least ``least_pages`` or, on a site of fewer than seven,
    two pages that make up three quarters of them. Copies of a page count as one page. Blank
    lines stay, unless nothing else is left; the text is empty then. Null texts and texts without a site stay as
    they are.
    """
    known = stage(boilerplate(docs, ratio, least_pages), "line-dedup").select(
        F.col("source").alias("__site"), F.col("lines").alias("__lines"))
    kept = F.filter(_lines("text"), lambda line: ~F.array_contains("__lines", _line_key(line)))
    rest = F.array_join(kept, "\n")
    shortened = F.when(F.col("__lines").isNull() | F.col("text").isNull(), F.col("text")).when(
        F.trim(F.translate(rest, "\n\r\t", "")) == "", "").otherwise(rest)
    return docs.join(known, docs["source"] == known["__site"], "left").select(
        *(shortened.alias(c) if c == "text" else docs[c] for c in docs.columns))


def line_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents without boilerplate lines."""
    return drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet"))
