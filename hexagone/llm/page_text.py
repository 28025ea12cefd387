"""Extract the main text of web pages, by what the pages of a site have in common.

All pages of a host are merged into one style tree: elements with the same tags, class
names and ids from the root down are one branch.  A branch matters as far as its pages
differ in it, measured by entropy: of the rows of children it has (presentation) and
of the texts it holds (content).  Branches that matter little are the site's template, and
are cut from each of its pages.

Entropy needs pages to compare, and an advert that changes on every page looks like an
article to it.  So what a page's own markup says comes first: menus, adverts, comments and
the like go by their tags and names, and where a page marks its article, only that
is kept, less the template branches within.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hexagone.llm.hashing import slices
from hexagone.llm.page_blocks import UNMARKED, split_page
from hexagone.sources.storage import new_run_folder

CONTENT_WEIGHT = 0.9
"""How much of a branch's importance its texts decide; the rest is its presentation's."""

LEAST_IMPORTANCE = 0.4
"""A template branch has less than this part of the importance of its site's most important branch."""

FEWEST_BLOCKS = 10
"""Blocks of text that a branch must have on a site to be judged."""

FEWEST_PERCENT = 1
"""The same, in percent of the site's pages; so a site has a bounded number of template branches."""

_BLOCK = pa.struct([("text", pa.string()), ("mark", pa.int32()), ("branches", pa.list_(pa.int64())),
                    ("template", pa.list_(pa.int64()))])
_ELEMENT = pa.struct([("branch", pa.int64()), ("children", pa.int64())])
_SPLIT_DDL = ("page_id long, url string, site string, blocks array<struct<text string, mark int, branches array<long>, "
              "template array<long>>>, elements array<struct<branch long, children long>>")


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_run_folder(rows.sparkSession, "page-text")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def split_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, site, blocks, elements) of every page; ``site`` is the host in its address, or NULL."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [split_page(html or "") for html in part["html"].to_pylist()]
                blocks = pa.array([[b._asdict() for b in blocks] for blocks, _ in found], pa.list_(_BLOCK))
                elements = pa.array([[{"branch": b, "children": c} for b, c in set(seen)] for _, seen in found],
                                    pa.list_(_ELEMENT))
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], part["site"], blocks, elements],
                                                 ["page_id", "url", "site", "blocks", "elements"])

    site = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.nullif(site, F.lit("")).alias("site"),
                        F.col("html").cast("string")).mapInArrow(split, _SPLIT_DDL)


def _entropy(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, n, differ): how much ``n`` counted values under each key differ; 0 if all are equal, 1 if none are."""
    n, same = F.sum("n"), F.sum(F.col("n") * F.log(F.col("n").cast("double")))
    return rows.groupBy(*keys).agg(n.alias("n"), same.alias("same")).select(
        *keys, "n", F.when(F.col("n") == 1, 1.0).otherwise(
            1 - F.col("same") / (F.col("n") * F.log(F.col("n").cast("double")))).alias("differ"))


def template_branches(split: DataFrame) -> DataFrame:
    """(site, template): the branches of each site that its pages fill much alike; sites without any are left out."""
    shown = split.where("site is not null").select("site", F.explode("blocks").alias("block")).where(
        F.col("block.mark") >= UNMARKED)
    texts = shown.groupBy("site", "block.branches", F.xxhash64("block.text").alias("text")).agg(F.count("*").alias("n"))
    leaves = _entropy(texts, "site", "branches")
    content = leaves.select("site", F.explode("branches").alias("branch"), "n", "differ").groupBy("site", "branch").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("differ")) / F.sum("n")).alias("content"))

    rows = split.where("site is not null").select("site", F.explode("elements").alias("element")).groupBy(
        "site", "element.branch", "element.children").agg(F.count("*").alias("n"))
    presentation = _entropy(rows, "site", "branch").select("site", "branch", F.col("differ").alias("presentation"))

    importance = CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("presentation")
    branches = content.join(presentation, ["site", "branch"]).select("site", "branch", "n", importance.alias("importance"))
    sites = split.groupBy("site").agg(F.count("*").alias("pages")).join(
        branches.groupBy("site").agg(F.max("importance").alias("best")), "site")
    judged = (F.col("n") >= FEWEST_BLOCKS) & (100 * F.col("n") >= FEWEST_PERCENT * F.col("pages"))
    return branches.join(sites, "site").where(judged & (F.col("importance") < LEAST_IMPORTANCE * F.col("best"))).groupBy(
        "site").agg(F.collect_list("branch").alias("cut"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): each page's main text, its blocks joined by one space.

    NULL and empty pages, and pages that hold nothing but furniture, have empty text.  A page
    without a host in its address is judged by its own markup alone.  Repeated rows are
    pages of their own, and no row is dropped.
    """
    split = _stored(split_pages(pages))
    judged = split.join(_stored(template_branches(split)), "site", "left")
    highest = F.array_max(F.transform("blocks", lambda b: b["mark"]))
    own = F.filter("blocks", lambda b: (b["mark"] >= UNMARKED) & (b["mark"] == F.col("highest")) & ~F.coalesce(
        F.arrays_overlap(b["template"], F.col("cut")), F.lit(False)))
    text = F.array_join(F.transform(own, lambda b: b["text"]), " ")
    return judged.withColumn("highest", highest).select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
