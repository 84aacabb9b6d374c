"""Quality rules whose cutoffs are certified against labelled documents.

Rules of thumb on word counts, signs and repetition reject poor text, but a
cutoff set by hand may cost good documents. Here all rules tighten together in
steps. For each stratum of documents, exact binomial tests on labelled good
documents decide how far to go: the strictest step is used up to which the
share of good documents lost is proven to stay below a limit.

Everything is built from Spark's own expressions and runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Cutoffs of each rule at the first, mildest step and at the last one
RULES = {
    "symbols": ("n_symbols / word_chars", 0.30, 0.02),
    "exclamations": ("n_exclamations / word_chars", 0.30, 0.02),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.95, 0.40),
    "repetition": ("n_repeat_words / n_words", 0.50, 0.45),
}
STEPS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))
                             | F.when(j > 0, F.get(s, j - 1)["h"] == x["h"]).otherwise(False))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        # a window adds the words up to the next one, three at most
        def total(p: Column) -> Column:
            return F.aggregate(F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
                               F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, places), total)

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the counts that the rules use, over the whole text:
    ``n_words, word_chars, n_symbols, n_exclamations, n_lines`` (with a word)``,
    n_dup_lines`` (equal to an earlier line) and ``n_repeat_words``. A null
    text counts as empty."""
    body = F.coalesce(F.col("body"), F.lit(""))
    trimmed = F.btrim(body, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    without = lambda signs: F.length(body) - F.length(F.translate(body, signs, ""))
    by_word = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r")))
    by_line = _let(lines, lambda s: F.struct(F.size(s).alias("n"), F.size(F.array_distinct(s)).alias("d")))
    return (docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
            .select("id", by_word.alias("w"), by_line.alias("l"), F.length(F.translate(body, BLANKS, "")).alias("c"),
                    without(SYMBOLS).alias("s"), without("!").alias("e"))
            .select(F.col("id").alias(key), *[value.cast("long").alias(name) for name, value in {
                "n_words": F.col("w.n"), "word_chars": F.col("c"), "n_symbols": F.col("s"),
                "n_exclamations": F.col("e"), "n_lines": F.col("l.n"), "n_dup_lines": F.col("l.n") - F.col("l.d"),
                "n_repeat_words": F.col("w.r")}.items()]))


def rejecting_step() -> Column:
    """The first, mildest step at which some rule rejects the row, from 1;
    ``STEPS + 1`` if none does."""
    steps = []
    for expression, mildest, strictest in RULES.values():
        top, bottom = expression.split(" / ")
        share = F.coalesce(F.col(top) / F.nullif(F.col(bottom), F.lit(0)), F.lit(0.0))
        ratio = (strictest / mildest) ** (1 / (STEPS - 1))
        steps.append(sum((share <= mildest * ratio ** k).cast("int") for k in range(STEPS)) + 1)
    return F.least(*steps)


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of ``n!`` by Stirling's series, from 8 up."""
    x = n + 8.0
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
              + 1 / (1260 * x ** 5))
    return series - sum(F.log(n + float(i)) for i in range(1, 8))


def binomial_tail(losses: Column, trials: Column, share: float, terms: int = 2000) -> Column:
    """Probability of at most ``losses`` in ``trials`` draws that each lose
    with probability ``share``. Terms are added from the largest down; what
    lies beyond ``terms`` of them is bounded from above by a geometric series.
    1 where ``losses`` reach the expected number."""
    k, n = losses.cast("double"), trials.cast("double")
    first = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
             + k * math.log(share) + (n - k) * math.log1p(-share))
    fall = lambda j: (k - j) * (1 - share) / ((n - k + j + 1) * share)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    add = lambda a, j: F.struct((a["term"] * fall(j)).alias("term"), (a["sum"] + a["term"] * fall(j)).alias("sum"))
    added = F.aggregate(F.sequence(F.lit(0), F.least(losses.cast("int"), F.lit(terms))), start, add)
    rest = added["term"] / (1 - fall(F.lit(0)))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(first) * (added["sum"] + rest)))


def certified_steps(good: DataFrame, strata: int, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum`` and the strictest certified ``step`` (0: none).

    ``good`` has ``stratum`` and ``rejected_at`` (see ``rejecting_step``) of
    labelled good documents. Steps are tested from the mildest on, and testing
    stops at the first that fails, so one error budget covers the sequence; it
    is divided by the number of ``strata``. With probability ``1 - error``, no
    stratum loses more than ``max_loss`` of its good documents.
    """
    counts = good.groupBy("stratum", "rejected_at").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("stratum").agg(F.sum("n").alias("trials"))
    grid = totals.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))
    lost = (grid.join(counts, "stratum").groupBy("stratum", "step", "trials")
            .agg(F.sum(F.when(F.col("rejected_at") <= F.col("step"), F.col("n")).otherwise(0)).alias("losses")))
    tested = lost.withColumn("passes", binomial_tail(F.col("losses"), F.col("trials"), max_loss) <= error / strata)
    so_far = Window.partitionBy("stratum").orderBy("step")
    return (tested.withColumn("certified", F.min("passes").over(so_far)).groupBy("stratum")
            .agg(F.max(F.when(F.col("certified"), F.col("step")).otherwise(0)).alias("step")))


def judge(counts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``text_counts``.

    The base rules fail documents of fewer than 50 words and those with more
    than half of their words in repeated windows. The others are judged with
    the cutoffs certified for their stratum, which is their length: below 150,
    below 600, and from 600 words. A stratum with too few labels certifies
    nothing and loses nothing. ``labels`` that are null or repeated with
    different values are used as they stand, row by row.
    """
    lengths = F.when(F.col("n_words") < 150, 0).when(F.col("n_words") < 600, 1).otherwise(2)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counts.withColumns({"base_failed": failed, "stratum": lengths, "rejected_at": rejecting_step()})
    good = rows.where(~F.col("base_failed")).join(labels.where(F.col(label) == 1).select(key), key)
    steps = certified_steps(good, 3, max_loss, error)
    kept = ~F.col("base_failed") & (F.col("rejected_at") > F.coalesce("step", F.lit(0)))
    return (rows.join(F.broadcast(steps), "stratum", "left").withColumn("kept", kept)
            .drop("stratum", "rejected_at", "step"))
