"""Judge URLs by rules, and the rest by two character models learned from judged URLs.

Each model is a variable-order Markov model: the chance of a character after the five before it
falls back to four, three and so on to none, weighted by how often and how variedly the longer
context was seen (Witten-Bell smoothing). A URL's score is the mean difference of its characters'
log-likelihoods under the accepted and the rejected model. The cutoff is calibrated on judged URLs
held out from training.

The models are one table with a row for each run of up to six characters seen in training, so they
grow with the corpus. A run's weight holds what it adds to the score, also as the context of the next
character; a URL's score is the sum over its runs. Native Spark expressions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from harmonia.llm.tables import stored

#: Start, letters, "0" for any digit, punctuation, and "~" for all else; a symbol's code is its place.
SYMBOLS = "^abcdefghijklmnopqrstuvwxyz0./-_?=&#%:+~"
START, END = "^", "$"
#: Symbols that can follow a context: the end of a URL can, its start cannot.
N = len(SYMBOLS)
#: Symbols in the longest run: a symbol and the five before it.
LONGEST = 6
UNIT = 1 << 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both are empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part(r"://([^/?#]*)"), UPPER, LOWER), part(r"://[^/?#]*([^?#]*)")


def symbols(url: Column) -> Column:
    """A URL's symbols after its scheme, one character each, between a start and an end; empty for an empty URL."""
    bare = F.regexp_replace(F.translate(F.regexp_replace(F.coalesce(url, F.lit("")), r"^.*?://", ""), UPPER, LOWER), "[0-9]", "0")
    known = F.regexp_replace(bare, r"[^a-z0./\-_?=&#%:+]", "~")
    return F.when(known != "", F.concat(F.lit(START), known, F.lit(END))).otherwise("")


def _held_out(shown: Column) -> Column:
    """True for a fifth of all URLs; those with equal symbols go together."""
    codes = F.translate(F.regexp_replace(shown, r"[\^$]", ""), SYMBOLS, "".join(chr(48 + i) for i in range(N)))
    return F.pmod(F.xxhash64(F.transform(F.split(F.concat(F.lit("00"), codes), ""), lambda c: F.ascii(c) - 48)), F.lit(5)) == 0


def runs(shown: Column) -> Column:
    """All runs of one to ``LONGEST`` symbols."""
    ending_at = lambda i: F.transform(F.sequence(F.lit(1), F.least(i, F.lit(LONGEST))), lambda k: shown.substr(i - k + 1, k))
    return F.when(shown != "", F.flatten(F.transform(F.sequence(F.lit(1), F.length(shown)), ending_at)))


def _weights(counts: DataFrame) -> tuple[DataFrame, float, bool]:
    """(run, weight) for all runs seen in training, what each symbol of a URL adds besides, and
    whether both models have seen any URL.

    Weights are whole numbers of 1 / ``UNIT``, so their sums do not depend on the order of rows.
    """
    sides = ("good", "bad")
    ratio = lambda name: F.log(F.col(f"{name}_good")) - F.log(F.col(f"{name}_bad"))
    sized = counts.withColumn("size", F.length("run"))
    singles = sized.where((F.col("size") == 1) & (F.col("run") != START))
    totals = singles.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides]).first()
    base = math.log((totals["bad"] + N) / (totals["good"] + N))

    before = sized.where("size > 1").groupBy(F.expr("left(run, size - 1)").alias("context")).agg(
        *[F.sum(s).alias(f"n_{s}") for s in sides], *[F.sum((F.col(s) > 0).cast("int")).alias(f"kinds_{s}") for s in sides])
    for s in sides:  # the share left to the shorter context
        before = before.withColumn(f"rest_{s}", F.when(F.col(f"n_{s}") > 0, F.col(f"kinds_{s}") / (F.col(f"n_{s}") + F.col(f"kinds_{s}"))).otherwise(1.0))
    contexts = stored(before.withColumn("back", ratio("rest")), "url-contexts")

    level = stored(singles.select("run", *[((F.col(s) + 1.0) / (totals[s] + N)).alias(f"p_{s}") for s in sides])
                   .withColumn("own", ratio("p") - base), "url-runs")
    levels = [level, counts.where(F.col("run") == START).select("run", F.lit(1.0), F.lit(1.0), F.lit(0.0))]
    for size in range(2, LONGEST + 1):
        shorter = level.select(F.col("run").alias("end"), *[F.col(f"p_{s}").alias(f"short_{s}") for s in sides])
        joined = (sized.where(F.col("size") == size).withColumns({"context": F.expr("left(run, size - 1)"), "end": F.expr("right(run, size - 1)")})
                  .join(shorter, "end").join(contexts, "context"))
        likely = [(F.when(F.col(f"n_{s}") > 0, F.col(s) / (F.col(f"n_{s}") + F.col(f"kinds_{s}"))).otherwise(0.0)
                   + F.col(f"rest_{s}") * F.col(f"short_{s}")).alias(f"p_{s}") for s in sides]
        level = stored(joined.select("run", *likely, "back", ratio("short").alias("short"))
                       .select("run", "p_good", "p_bad", (ratio("p") - F.col("short") - F.col("back")).alias("own")), "url-runs")
        levels.append(level)
    weight = F.round((F.col("own") + F.coalesce("back", F.lit(0.0))) * UNIT).cast("long")
    weights = (reduce(DataFrame.union, levels).select("run", "own")
               .join(contexts.select(F.col("context").alias("run"), "back"), "run", "left").select("run", weight.alias("weight")))
    return stored(weights, "url-model"), base, min(totals["good"], totals["bad"]) > 0


def judge(urls: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
          max_false_rejection: float = 0.05) -> DataFrame:
    """(``id_col``, host, path, rule, verdict, score) for every row.

    The longest fitting rule decides. The URLs that rules allow and block train the two models, a
    fifth of them held out; the cutoff lets at most about ``max_false_rejection`` of the held-out
    allowed URLs be blocked. A URL without symbols has no score and is allowed, and so are all
    others unless the rules both allow and block some URLs to learn from.
    """
    host, path = host_and_path(F.col(url_col))
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    chosen = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in longest], F.lit(None).cast("string"))
    rows = stored(urls.select(id_col, host.alias("host"), path.alias("path"), symbols(F.col(url_col)).alias("symbols"))
                  .withColumns({"rule": chosen(lambda r: r.host + r.path), "ruled": chosen(lambda r: r.verdict),
                                "row": F.monotonically_increasing_id()}), "urls")
    held_out = _held_out(F.col("symbols"))
    counts = stored(rows.where(F.col("ruled").isNotNull() & ~held_out).select("ruled", F.explode(runs(F.col("symbols"))).alias("run"))
                    .groupBy("run").agg(F.sum((F.col("ruled") == "allow").cast("long")).alias("good"),
                                        F.sum((F.col("ruled") == "block").cast("long")).alias("bad")), "url-counts")
    weights, base, learned = _weights(counts)
    sums = (rows.select("row", F.explode(runs(F.col("symbols"))).alias("run")).join(weights, "run")
            .groupBy("row").agg(F.sum("weight").alias("total")))
    mean = F.coalesce("total", F.lit(0)) / UNIT / (F.length("symbols") - 1) + base
    scored = stored(rows.join(sums, "row", "left").withColumn("score", F.when(F.col("symbols") != "", mean)), "url-scores")
    cutoff = (scored.where(held_out & (F.col("ruled") == "allow"))
              .agg(F.percentile_approx("score", max_false_rejection, 10_000).alias("cutoff")).scalar())
    blocked = F.coalesce((F.col("score") < 0) & (F.col("score") < cutoff), F.lit(False)) if learned else F.lit(False)
    return scored.select(id_col, "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score")
