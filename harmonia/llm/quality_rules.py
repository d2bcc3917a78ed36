"""Rule-based quality filtering with cutoffs that are certified on labelled documents.

Each rule compares one ratio of a text (symbols per word, repeated share, ...) with a cutoff. A
cutoff may be used for a stratum, such as a language, only if an exact binomial bound on the
labelled good documents of that stratum shows that it rejects few of them. The allowed share and
the error probability are divided over the rules and strata, so the guarantee holds for all of
them together. Everything runs as native Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LEVELS = 64

#: Ratios that grow as a text gets worse: counted per, and a level's size.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.05),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.02),
    "repeated_words": ("n_repeat_words", "n_words", 0.02),
    "capitals": ("n_capitals", "word_chars", 0.02),
    "exclamations": ("n_exclamations", "n_words", 0.05),
}


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use. NULL counts as an empty text; every count is then 0.

    ``n_repeat_words`` counts the words that lie in a run of five words found twice or more in the
    text; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.trim(text, F.lit(SPACES))
    has_word = lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0
    counted = docs.withColumns({
        "__words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN)),
        "__lines": F.filter(F.split(text, "\n"), has_word),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
    })
    words = F.col("__words")
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + t) for t in range(WINDOW)]))
    counted = counted.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__runs": F.when(F.size(words) >= WINDOW, runs),
    }).drop("__words", "__lines")
    repeats = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = F.sort_array(F.transform("__runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    counted = counted.withColumn("__placed", F.when(repeats, placed)).drop("__runs")
    return counted.withColumn("n_repeat_words", F.coalesce(_covered(F.col("__placed")), F.lit(0)).cast("long")).drop("__placed")


def _covered(placed: Column) -> Column:
    """Words inside the runs that occur more than once, from (run, position) pairs in order."""
    twins = F.zip_with(placed, F.slice(placed, F.lit(2), F.size(placed)),
                       lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
    at = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(at, start, lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"),
                                                        i.alias("last")), lambda s: s["n"])


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _levels() -> Column:
    """The level of each rule's ratio, 0 for a ratio that cannot be formed."""
    ratio = lambda count, per: F.try_divide(F.col(count), F.col(per))
    return F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(
        F.least(F.floor(ratio(count, per) / unit), F.lit(LEVELS)), F.lit(0)).cast("int").alias("level"))
        for name, (count, per, unit) in RULES.items()])


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """ln P(X <= k) for X ~ Binomial(n, p), exact for k < n * p.

    One pass keeps ln P(X = i) and the sum of all terms up to i divided by the i-th.
    """
    odds = p / (1 - p)
    start = F.struct((n * math.log1p(-p)).alias("term"), F.lit(1.0).alias("total"))

    def step(s: Column, i: Column) -> Column:
        ratio = (n - i + 1) / i * odds
        return F.struct((s["term"] + F.log(ratio)).alias("term"), (1 + s["total"] / ratio).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, step, lambda s: s["term"] + F.log(s["total"]))


def certified_cutoffs(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                      max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): for each labelled stratum, a map from rule to the least rejected level.

    A cutoff is certified if the exact bound allows at most ``max_false_rejection`` / rules of the
    stratum's good documents to be rejected, at error probability ``error`` / (rules * strata).
    Cutoffs are tested from the mildest on, so testing many costs nothing. Of the certified ones,
    that with the most rejected bad less rejected good labels is taken, the mildest among equals.
    A rule without a certified and useful cutoff is left out; so are strata with too few labels.
    """
    judged = (stats.where(~base_failed()).join(labels.where("quality is not null").select(id_col, "quality"), id_col)
              .select(F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"), "quality", F.explode(_levels()).alias("r")))
    counts = (judged.groupBy("stratum", "r.rule", "r.level")
              .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"),
                   F.sum((F.col("quality") == 0).cast("long")).alias("bad")))
    whole = Window.partitionBy("stratum", "rule")
    beyond = whole.orderBy(F.col("level").desc())
    share = max_false_rejection / len(RULES)
    tested = (counts.withColumns({"n": F.sum("good").over(whole), "k": F.sum("good").over(beyond),
                                  "caught": F.sum("bad").over(beyond)})
              .join(counts.select(F.count_distinct("stratum").alias("strata")).hint("broadcast"))
              .where((F.col("level") > 0) & (F.col("k") < F.col("n") * share) & (F.col("caught") > F.col("k")))
              .where(log_binomial_cdf(F.col("k"), F.col("n"), share) <= F.log(error / len(RULES) / F.col("strata"))))
    best = tested.groupBy("stratum", "rule").agg(F.max(F.struct(F.col("caught") - F.col("k"), "level"))["level"].alias("level"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("cutoffs"))


def with_verdict(stats: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``: no base rule failed and no ratio reaches its certified cutoff."""
    beyond = F.exists(_levels(), lambda r: F.coalesce(r["level"] >= F.col("cutoffs")[r["rule"]], F.lit(False)))
    return (stats.withColumn("__stratum", F.coalesce(F.col(stratum_col), F.lit("")))
            .join(cutoffs.withColumnRenamed("stratum", "__stratum"), "__stratum", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.when(F.col("cutoffs").isNull(), False).otherwise(beyond))
            .drop("__stratum", "cutoffs"))
