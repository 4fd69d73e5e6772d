"""Filter documents by text statistics whose limits follow the data.

Instead of fixed cutoffs, each language and source has limits of its own: quantiles
of its documents, read from quantile sketches. Junk has high values, so the spread is
taken below the median, where junk does not move it. A sketch counts documents in buckets of equal
relative width; counts add up, so sketches merge exactly and in any order, and a source with a third of
all documents costs no more than its share. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omniwh.session import stored

#: Statistics with a high limit, as logarithms of a ratio of two counts: symbols, repeated lines, repeated words, word length.
_RATIOS = {"symbols": ("n_symbols", "word_chars"), "dup_lines": ("n_dup_lines", "n_lines"),
           "repeats": ("n_repeat_words", "n_words"), "word_length": ("word_chars", "n_words")}
#: Buckets for each factor of e, so a bucket is half a percent wide.
_BUCKETS = 200


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside a nested lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, size: int) -> Column:
    """Words in runs of ``size`` words that occur twice or more, each word once."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    entries = lambda hashes: F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(rows: Column) -> Column:
        at = lambda i: F.get(rows, i)["h"]
        twice = F.filter(rows, lambda r, i: (r["h"] == at(i - 1)) | (r["h"] == at(i + 1)))
        places = F.array_sort(F.transform(twice, lambda r: r["i"]))
        return _let(places, lambda p: F.aggregate(p, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")), lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(size), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"]))

    count = _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                 .otherwise(_let(entries(hashes), covered)))
    return F.when(F.size(words) > size, count).otherwise(F.lit(0))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of every text: (doc_id, groups, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    flat = text
    for c in "\t\n\x0b\x0c\r":
        flat = F.replace(flat, F.lit(c), F.lit(" "))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(*[F.col(c).alias(c) for c in group_cols]).alias("groups"),
                       text.alias("text"), flat.alias("flat"))
    removed = F.col("text")
    for c in "#*$%&|<>":
        removed = F.replace(removed, F.lit(c), F.lit(""))
    words = F.array_remove(F.split("flat", " "), "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    count = lambda c: c.cast("long")
    return rows.select(
        "doc_id", "groups",
        _let(words, lambda w: F.struct(count(F.size(w)).alias("n_words"), count(_repeated_words(w, 8)).alias("n_repeat_words"))).alias("w"),
        count(F.length(F.replace("flat", F.lit(" "), F.lit("")))).alias("word_chars"),
        count(F.octet_length("text") - F.octet_length(removed)).alias("n_symbols"),
        _let(lines, lambda x: F.struct(count(F.size(x)).alias("n_lines"), count(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
    ).select("doc_id", "groups", "w.n_words", "word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")


def _middles(counts: DataFrame, group: str, quantile: float) -> DataFrame:
    """(group, n, middles): the median of each statistic and its distance down to the lower quantile.

    ``counts`` has documents per group, statistic and bucket, a bounded number of rows for each group.
    """
    each = Window.partitionBy(group, "statistic")
    summed = counts.withColumn("upto", F.sum("n").over(each.orderBy("bucket"))).withColumn("all", F.sum("n").over(each))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("bucket"))) / _BUCKETS
    found = summed.groupBy(group, "statistic").agg(F.max("all").alias("n"), at(0.5).alias("median"),
                                                   (at(0.5) - at(1 - quantile)).alias("down"))
    return found.groupBy(group).agg(F.max("n").alias("n"), F.map_from_entries(F.collect_list(
        F.struct("statistic", F.struct("median", "down")))).alias("middles"))


def quality_filter(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   group_cols: tuple[str, ...] = ("lang", "source"), quantile: float = 0.95,
                   spread: float = 2.5, min_words: int = 20, max_repeat_percent: int = 30,
                   min_group: int = 200) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of every row.

    A text fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` % of them in repeated runs of eight. The others are judged by the
    logarithms of their shares of symbols, repeated lines and repeated words and of their word length; one is
    added to both counts of a share, so that texts without any differ by their length. Each group's limit is its
    median plus ``spread`` times the distance from there down to its lower quantile, 1 - ``quantile``.
    A group with fewer than ``min_group`` such texts, without any spread, or whose median is beyond the limit of
    all groups that differ only in the last of ``group_cols``, takes the limit of those; where these have no spread
    either there is no limit. A document beyond any limit is not kept, but a single symbol or line is
    never beyond one. Null groups are a group of their
    own; a null text has no words and fails.
    """
    ratio = lambda part, whole: F.ln((F.col(part) + 1) / (F.col(whole) + 1))
    rows = text_statistics(docs, id_col, text_col, group_cols).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    rows = stored(rows.withColumns({name: ratio(*counts) for name, counts in _RATIOS.items()}), "statistics")
    wider = F.struct(F.lit(0).alias("all"), *[F.col(f"groups.`{c}`").alias(c) for c in group_cols[:-1]])
    buckets = F.array(*[F.struct(F.lit(name).alias("statistic"), F.round(F.col(name) * _BUCKETS).cast("int").alias("bucket"))
                        for name in _RATIOS])
    counts = stored(rows.where("not base_failed").select("groups", F.inline(buckets))
                        .groupBy("groups", "statistic", "bucket").agg(F.count("*").alias("n")).withColumn("wider", wider), "sketches")
    merged = counts.groupBy("wider", "statistic", "bucket").agg(F.sum("n").alias("n"))
    own = _middles(counts, "groups", quantile).select(F.col("groups").alias("of"), "n", F.col("middles").alias("own"))
    every = _middles(merged, "wider", quantile).select(F.col("wider").alias("in"), F.col("middles").alias("every"))
    inside = F.struct(F.lit(0).alias("all"), *[F.col(f"of.`{c}`").alias(c) for c in group_cols[:-1]])
    limits = own.join(every, inside.eqNullSafe(F.col("in")))

    within = F.lit(True)
    for name in _RATIOS:
        limit = lambda c: F.when(F.col(c)[name]["down"] > 0, F.col(c)[name]["median"] + spread * F.col(c)[name]["down"])
        foreign = (F.col("n") < min_group) | limit("own").isNull() | (F.col("own")[name]["median"] > limit("every"))
        inside = F.col(name) <= F.when(foreign, limit("every")).otherwise(limit("own"))
        within = within & ((F.col(_RATIOS[name][0]) <= 1) | F.coalesce(inside, F.lit(True)))
    return rows.join(limits, F.col("groups").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"))


def rule_filter(spark, sf_dir: str) -> DataFrame:
    """Every document's text statistics and whether it passes its language's and source's limits."""
    return quality_filter(spark.read.parquet(f"{sf_dir}/documents.parquet"))
