"""URL filtering by hand-written rules and by rules mined from labels.

Association rules are mined with FP-growth from the parts of labelled URLs:
which combinations of host names, path parts and endings go with pages that
were judged bad.  Rules with enough support and confidence are matched through
an inverted index that lists each rule under its rarest part.

FP-growth lists every combination of parts that often go together, which
explodes on deep paths.  So it gets only what a combination can decide: a part
that is telling by itself is a rule already, one that few bad URLs have is in
none, and parts that always occur together count as one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petromart.llm.storage import store
from petromart.operators.joins import join_group_facts

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BAD = "verdict:block"


@dataclass(frozen=True)
class MiningParams:
    """A mined rule fits at least ``min_urls`` bad URLs, and ``min_confidence`` of the labelled URLs it fits are bad.

    The number does not depend on how many URLs are labelled: a site's own
    pages decide about it, and a few bad ones are no rule.
    """

    min_urls: int = 10
    min_confidence: float = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_parts(host: Column, path: Column) -> Column:
    """The distinct parts of a URL that rules may combine; digits count as one sign."""
    labels = F.transform(F.array_remove(F.split(host, r"[.]"), ""), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.array_remove(F.split(F.regexp_replace(path, r"\d+", "0"), "/"), ""), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.concat(labels, steps)))


def policy_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest hand-written rule that fits, NULL where none does.

    A rule such as ("block", "example.com/en/") fits its host and all
    subdomains where the path starts like its own.
    """
    rule = verdict = None
    for name, pattern in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, rest = pattern.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        rule = F.when(fits, pattern) if rule is None else rule.when(fits, pattern)
        verdict = F.when(fits, name) if verdict is None else verdict.when(fits, name)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def mine_rules(parts: DataFrame, params: MiningParams = MiningParams()) -> tuple[DataFrame, DataFrame]:
    """((part, item), (item, items, confidence)): what each part counts as, and the rules for bad URLs over such items.

    ``parts`` has a row for each labelled URL: parts (distinct texts) and bad
    (boolean).  A rule fits a URL that has a part for each of its ``items``; it
    is listed under its rarest one.
    """
    kinds = store(parts.groupBy("parts").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")), "labelled-urls")
    each = kinds.select(F.explode("parts").alias("part"), "n", "n_bad", F.xxhash64("parts").cast("decimal(20,0)").alias("mark"))
    # Parts with equal marks stand in the same URLs.
    known = (each.groupBy("part").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), F.sum("mark").alias("mark"))
             .where(F.col("n_bad") >= params.min_urls).withColumn("confidence", F.col("n_bad") / F.col("n"))
             .withColumn("telling", F.col("confidence") >= params.min_confidence))
    together = Window.partitionBy("telling", "n", "n_bad", "mark")
    known = store(known.withColumn("item", F.min("part").over(together)), "url-parts")
    items = known.select("part", "item")
    telling = known.where("telling").select("item", F.array("item").alias("items"), "confidence").distinct()

    open_parts = known.where("not telling").select(F.col("part").alias("_part"), "item")
    mixed = (kinds.select("parts", "n", "n_bad", F.explode("parts").alias("_part")).join(open_parts, "_part")
             .groupBy("parts", "n", "n_bad").agg(F.collect_set("item").alias("items")))
    copies = F.concat(F.array_repeat(F.array_append("items", _BAD), F.col("n_bad").cast("int")), F.array_repeat("items", (F.col("n") - F.col("n_bad")).cast("int")))
    baskets = store(mixed.select(F.explode(copies).alias("items")), "mixed-urls")
    # Half a URL less keeps rounding from asking for one more; a support of 1 is the most that can be asked for.
    n, least = max(1, baskets.count()), params.min_urls - 0.5
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / n), minConfidence=params.min_confidence).fit(baskets)
    rules = (model.associationRules.where((F.col("consequent")[0] == _BAD) & (F.col("support") * n >= least))
             .select(F.array_sort("antecedent").alias("items"), "confidence"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rarest = (rules.withColumn("item", F.explode("items")).join(single, "item")
              .groupBy("items", "confidence").agg(F.min(F.struct("freq", "item"))["item"].alias("item")))
    return items, telling.unionByName(rarest.select("item", "items", "confidence"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], params: MiningParams = MiningParams()) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) for every row of ``pages`` (page_id, url).

    The longest hand-written rule decides; without one, a URL is blocked when a
    mined rule matches, whose highest ``confidence`` is given, and allowed
    otherwise.  ``labels`` (page_id, bad) are what rules are mined from; NULLs
    in it do not count.  A NULL or malformed URL has empty parts and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("parts", url_parts(F.col("host"), F.col("path")))
    labels = labels.where("page_id is not null and bad is not null").select(F.col("page_id").alias("_page"), "bad")
    items, mined = mine_rules(pages.join(labels, F.col("page_id") == F.col("_page")).where(F.size("parts") > 0).select("parts", "bad"), params)

    # URLs that differ in numbers only have equal parts, so each kind of URL is matched once.
    kinds = pages.select(F.col("parts").alias("kind")).distinct().select("kind", F.explode("kind").alias("part"))
    known = (join_group_facts(kinds, items, "part", "kind").groupBy("kind").agg(F.collect_set("item").alias("has"))
             .select("kind", "has", F.explode("has").alias("item")))
    matched = (known.join(mined, "item").where(F.size(F.array_except("items", "has")) == 0)
               .groupBy("kind").agg(F.max("confidence").alias("confidence")))
    rule, verdict = policy_rule(F.col("host"), F.col("path"), rules)
    return (pages.join(matched, F.col("parts") == F.col("kind"), "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, doc_id, quality, toxic): the labels that judge web pages, those of the documents that the pages show.

    A page shows the document whose number ends the path of its URL, as in
    http://m.example.com/en/98.html?page=2.  Its own page_id says nothing about
    that.  Pages without a URL, a number or a label have no row, and one label
    may judge several pages.
    """
    _, path = host_and_path(F.col("url"))
    shown = pages.select("page_id", F.regexp_extract(path, r"/([0-9]+)(?:[.]html)?/?$", 1).alias("_number"))
    shown = shown.select("page_id", F.expr("try_cast(nullif(_number, '') as long)").alias("doc_id")).where("doc_id is not null")
    return shown.join(labels.select("doc_id", "quality", "toxic"), "doc_id").select("page_id", "doc_id", "quality", "toxic")


PAGE_LABELS_SQL = r"""
SELECT page_id, doc_id, quality, toxic
FROM (SELECT page_id, regexp_extract(split_part(split_part(url, '?', 1), '#', 1), '://[^/]*/(.*/)?([0-9]+)([.]html)?/?$', 2) AS number FROM pages) p
JOIN labels l ON TRY_CAST(nullif(number, '') AS BIGINT) = l.doc_id
"""
