"""Removal of boilerplate lines, found by the number of sites that carry them.

A HyperLogLog sketch of the sites is kept for each distinct line; sketches
merge, so a line on every page of the web costs one small row per task.
Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart.llm.columns import let
from petromart.llm.storage import store


@dataclass(frozen=True)
class SpreadParams:
    """A line on ``min_sites`` or more sites is boilerplate.

    Copies of one text count for one site, so a page does not turn into
    boilerplate by being mirrored.  Texts are copies if they are equal, or if
    their longest lines are equal and have ``story_chars`` or more: a story
    that many sites carry stays whole under each site's own header.  Lines
    without a letter or digit, such as a closing brace, stay.  ``sketch_bits`` sets the sketches' size;
    estimates within ``margin`` of the threshold are counted exactly (at 12
    bits the margin is six standard errors).
    """

    min_sites: int = 10
    story_chars: int = 200
    sketch_bits: int = 12
    margin: float = 0.1


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def boilerplate_lines(lines: DataFrame, params: SpreadParams = SpreadParams()) -> DataFrame:
    """The distinct ``line`` values of ``lines`` (line, story, site; the first two are digests) that stand on enough sites."""
    p = params
    spread = store(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", p.sketch_bits)).alias("sites"))
                   .where(F.col("sites") >= p.min_sites * (1 - p.margin)), "line-spread")
    clear = spread.where(F.col("sites") > p.min_sites * (1 + p.margin)).select("line")
    near = spread.where(F.col("sites") <= p.min_sites * (1 + p.margin)).select("line")
    counted = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
               .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= p.min_sites).select("line"))
    # Each group holds all sites where copies of one text have the line.  Grouping by one joint key
    # deals a line that stands on very many pages to many tasks.
    texts = (lines.join(clear.union(counted), "line").groupBy(F.concat("line", "story").alias("held"))
             .agg(F.min("site").alias("first"), F.max("site").alias("last")).where("first is not null"))
    mirrored = F.col("first") != F.col("last")
    voices = texts.select(F.substring("held", 1, 16).alias("line"), F.when(~mirrored, F.col("first")).alias("site"),
                          F.when(mirrored, F.col("held")).alias("text")).distinct()
    return voices.groupBy("line").count().where(F.col("count") >= p.min_sites).select("line")


def _story(text: Column, params: SpreadParams) -> Column:
    """Digest by which copies of a text are told: of its longest line if that is long enough, else of all of it."""
    longest = F.array_max(F.transform(F.split(text, "\n"), lambda line: F.struct(F.length(line).alias("size"), line.alias("line"))))
    return let(longest, lambda top: _digest(F.when(top["size"] >= params.story_chars, F.trim(F.lower(top["line"]))).otherwise(text)))


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the positions ``gone``."""
    return let(F.split(text, "\n"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))


def _cleaned(documents: DataFrame, params: SpreadParams) -> tuple[DataFrame, Column, Column]:
    """``documents`` joined with what to remove, the number of lines that go, and the text without them."""
    p = params
    line = F.trim(F.lower("col"))
    lines = store(documents.where("text is not null")
                  .select("doc_id", _digest(F.col("text")).alias("page"), _story(F.col("text"), p).alias("story"), F.col("source").alias("site"),
                          F.split("text", "\n").alias("lines"))
                  .select("doc_id", "page", "story", "site", F.posexplode("lines"))  # apart, so that digests are taken once a text, not once a line
                  .where(F.col("col").rlike(r"[\p{L}\p{N}]"))
                  .select("doc_id", "page", "story", "site", "pos", _digest(line).alias("line")),
                  "lines")
    found = boilerplate_lines(lines.select("line", "story", "site"), p)
    # A repeated row has its lines more than once here; a set makes up for that.
    gone = (lines.join(found, "line").groupBy(F.col("doc_id").alias("_id"), F.col("page").alias("_page"))
            .agg(F.collect_set("pos").alias("_gone")))
    here = documents["doc_id"].eqNullSafe(gone["_id"]) & (_digest(documents["text"]) == gone["_page"])
    text = F.when(gone["_gone"].isNull(), documents["text"]).otherwise(_without(documents["text"], gone["_gone"]))
    return documents.join(gone, here, "left"), F.coalesce(F.size(gone["_gone"]), F.lit(0)), text


def remove_boilerplate(documents: DataFrame, params: SpreadParams = SpreadParams()) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text`` and ``n_chars`` (where there is one) counted anew.

    Needs doc_id, text and source.  Lines are compared in lower case and
    without outer spaces.  A NULL source names no site but its documents are
    cleaned like others.  NULL and empty texts stay as they are, every row
    stays, and other columns pass through.
    """
    joined, _, text = _cleaned(documents, params)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*(new[c].alias(c) if c in new else documents[c] for c in documents.columns))


def boilerplate_report(documents: DataFrame, params: SpreadParams = SpreadParams()) -> DataFrame:
    """(doc_id, n_lines_removed, text): every document as cleaned."""
    joined, n_removed, text = _cleaned(documents, params)
    return joined.select(documents["doc_id"], n_removed.cast("long").alias("n_lines_removed"), text.alias("text"))
