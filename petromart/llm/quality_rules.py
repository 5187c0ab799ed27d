"""Quality rules whose limits follow the data.

Fixed rules take out texts that no corpus wants.  For the rest, quantile
sketches of a few measures are kept for each language and source, and a text
far outside the usual range of its own group goes.  The sketches of a language's
groups are merged too, and the smaller a group is, the more its limits follow
those of its language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart.llm.columns import let
from petromart.llm.storage import store

_SPACE = r"[\x20\x09-\x0D]+"

# Adaptive measures and how far beyond the usual range a text may always go (a short text may repeat its title as a footer).
MEASURES = {"symbols_per_word": 0.2, "chars_per_word": 2.0, "repeated_share": 0.3, "dup_lines_per_word": 0.05}


@dataclass(frozen=True)
class RuleParams:
    """Fixed: at least ``min_words`` words, at most ``max_repeat_percent`` of them in repeated 3-word windows.

    Adaptive: a measure may lie ``reach`` interquartile ranges, and its slack in
    MEASURES, above the upper quartile of its language and source.  The limits of
    a group of n texts count n times and those of its language ``language_weight``
    times.  Words may be as much too short as too long.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    language_weight: int = 200


def _repeat_words(words: Column) -> Column:
    """How many words stand in a 3-word window that occurs more than once."""
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.get(ordered, k)["h"].eqNullSafe(x["h"])
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(starts, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    return F.when(F.size(words) < 3, 0).otherwise(covered(let(windows, repeated)))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.array_remove(F.split(text, _SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words")))


def _limits(measured: DataFrame, p: RuleParams) -> DataFrame:
    """(lang, source, <measure>_low, <measure>_high) for every group, from its own or its language's sketches."""
    sketches = store(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "sketches")
    merged = sketches.groupBy(F.col("lang").alias("_lang")).agg(*(F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES))
    limits = []
    for m, slack in MEASURES.items():
        lows, highs = [], []
        for sketch in (m, f"_{m}"):
            q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            lows.append(q1 - p.reach * (q3 - q1) - slack if m == "chars_per_word" else F.lit(0.0))
            highs.append(q3 + p.reach * (q3 - q1) + slack)
        for name, (own, of_language) in {"low": lows, "high": highs}.items():
            blended = (F.col("n") * own + p.language_weight * of_language) / (F.col("n") + p.language_weight)
            limits.append(blended.alias(f"{m}_{name}"))
    return (sketches.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))
            .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits))


def judge_documents(documents: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for every row.

    Needs doc_id, text, lang and source; other columns are ignored.  Words are
    runs of anything but ASCII white space, and a NULL text has none.  A NULL
    language or source is a group like any other.
    """
    p = params
    n = F.col("n_words")
    measured = documents.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m")).select("doc_id", "lang", "source", "m.*")
    failed = (n < p.min_words) | (100 * F.col("n_repeat_words") > p.max_repeat_percent * n)
    per_word = lambda c: F.when(n > 0, F.col(c) / n).otherwise(0.0)
    measured = store(measured.withColumns({
        "base_failed": failed, "symbols_per_word": per_word("n_symbols"), "chars_per_word": per_word("word_chars"),
        "repeated_share": per_word("n_repeat_words"), "dup_lines_per_word": per_word("n_dup_lines")}), "measures")
    limits = _limits(measured.where("not base_failed"), p)
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    here = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    return measured.join(limits, here, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def keep_good_documents(documents: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns.

    Every row is judged by its own text, language and source, also where rows share a doc_id or have none.
    """
    own = {"doc_id": documents["doc_id"], "page": F.unhex(F.md5(documents["text"])), "lang": documents["lang"], "source": documents["source"]}
    named = documents.select(F.struct(*(c.alias(name) for name, c in own.items())).alias("doc_id"), "text", "lang", "source")
    kept = judge_documents(named, params).where("kept").select(*(F.col("doc_id")[name].alias(f"_kept_{name}") for name in own))
    same = [c.eqNullSafe(kept[f"_kept_{name}"]) for name, c in own.items()]
    return documents.join(kept, same, "left_semi")
