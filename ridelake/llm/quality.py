"""Document quality by weak supervision: rules vote, and their agreement sets their weight.

Each rule votes that a text is good, votes that it is bad, or abstains. No labels are needed:
expectation-maximisation over the counts of vote patterns estimates how often each rule votes
each way on good and on bad texts. A text is kept when its posterior probability of being good
is at least one half. There are at most ``3 ** rules`` patterns however large the corpus is,
so the corpus itself is read once, for the measures that the rules look at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents, stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Frequent words of English, German, Spanish and French prose, in lower case as inside a sentence.
FUNCTION_WORDS = (
    "the of and to in is that for it with as was on be at by this are from or "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la que el en y a los del se las por un para con no una su al es "
    "le et les des du une est pour qui dans pas sur au plus par avec il ce ne"
).split()
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of good texts, and of votes that are right, that the estimation starts from.
START_GOOD, START_RIGHT = 0.9, 0.9
#: The estimation ends when no estimate moves by more than this.
TOLERANCE = 1e-4


def _sorted_windows(words: Column) -> Column:
    """Starts of all 3-word windows, equal windows side by side, as they are sorted by hash."""

    def keyed(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

    return F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), keyed))["at"]


def _repeated_windows(words: Column, order: Column) -> Column:
    """Starts of windows whose three words equal those of a neighbour in ``order``."""

    def same(i: Column, j: Column) -> Column:
        equal = F.lit(True)
        for k in range(3):
            equal = equal & (F.get(words, i + k) == F.get(words, j + k))
        return F.coalesce(equal, F.lit(False))

    return F.filter(order, lambda at, k: same(at, F.get(order, k + 1)) | same(at, F.get(order, k - 1)))


def _covered_words(starts: Column) -> Column:
    """How many words lie in the 3-word windows that begin at ``starts``."""
    return F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"],
    )


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for each row with ``doc_id`` and ``text``.

    A word is a run of characters other than the six ASCII blanks. Adds ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in a 3-word window that
    occurs again), ``n_function_words`` (different ones of ``FUNCTION_WORDS``), ``n_capitals``
    and ``n_letters``.
    """
    text = F.coalesce("text", F.lit(""))

    def count(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")

    split = docs.select(
        "doc_id",
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        count(r"[#*$%&|<>]+").alias("n_symbols"),
        count(r"[A-Z]+").alias("n_capitals"),
        count(r"\p{L}+").alias("n_letters"),
    )
    # Each step is a column of its own: an array used inside a lambda must not be built per element.
    split = split.withColumn("order", _sorted_windows(F.col("words")))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered_words(_repeated_windows(F.col("words"), F.col("order"))).alias("n_repeat_words"),
        F.size(F.array_intersect("words", F.lit(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
        "n_capitals",
        "n_letters",
    )


def votes() -> dict[str, Column]:
    """The rules: 1 says good, -1 says bad, 0 abstains. Shares are compared without division."""

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    n, chars, letters = F.col("n_words"), F.col("word_chars"), F.col("n_letters")
    return {
        "symbols": rule(50 * F.col("n_symbols") <= n, 10 * F.col("n_symbols") > n),
        "letters": rule(100 * letters >= 95 * chars, 100 * letters < 90 * chars),
        "capitals": rule(10 * F.col("n_capitals") <= letters, 2 * F.col("n_capitals") > letters),
        "function_words": rule(F.col("n_function_words") >= 3, F.col("n_function_words") < 2),
        "repetition": rule(20 * F.col("n_repeat_words") <= n, 5 * F.col("n_repeat_words") > n),
    }


def _log_odds(names: list[str], good: float, rates: dict) -> Column:
    """Log odds that a text is good, from its votes."""
    total = F.lit(math.log(good / (1 - good)))
    for name in names:
        weight = {v: math.log(rates[name, v, True] / rates[name, v, False]) for v in (-1, 0, 1)}
        total = total + F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(weight[0])
    return total


def _estimate(patterns: DataFrame, names: list[str]) -> tuple[float, dict]:
    """Share of good texts, and each rule's rate of each vote on good and on bad texts.

    ``patterns`` has a column per rule and ``n``, the number of texts with these votes. Each
    step is one aggregation over that small table. One text's worth of the starting rates is
    added to each count, so no rate becomes 0 and a rule without votes stays neutral.
    """
    start = {}
    for name in names:
        for is_good in (True, False):
            right = 1 if is_good else -1
            start |= {(name, right, is_good): 0.8 * START_RIGHT, (name, -right, is_good): 0.8 * (1 - START_RIGHT), (name, 0, is_good): 0.2}
    good, rates = START_GOOD, start
    while True:
        p = 1 / (1 + F.exp(-_log_odds(names, good, rates)))
        sums = [F.sum("n").alias("all"), F.sum(F.col("n") * p).alias("good")]
        for name in names:
            for vote in (-1, 0, 1):
                is_vote = (F.col(name) == vote).cast("int") * F.col("n")
                sums += [F.sum(is_vote * p).alias(f"{name} {vote} True"), F.sum(is_vote * (1 - p)).alias(f"{name} {vote} False")]
        found = patterns.agg(*sums).first()
        if not found["all"]:
            return START_GOOD, start
        of = {True: found["good"], False: found["all"] - found["good"]}
        new_rates = {(n, v, g): (found[f"{n} {v} {g}"] + share) / (of[g] + 1) for (n, v, g), share in start.items()}
        new_good = (found["good"] + START_GOOD) / (found["all"] + 1)
        moved = max(abs(new_good - good), *(abs(new_rates[k] - rates[k]) for k in rates))
        good, rates = new_good, new_rates
        if moved < TOLERANCE:
            return good, rates


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): its measures, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word windows.
    ``kept``: not ``base_failed``, and ``p_good``, the posterior probability that the text is
    good, is at least one half. NULL and empty texts have no words and fail the base. Rules are
    weighed on the texts that pass the base. Repeated rows are judged alike.
    """
    rules = votes()
    names = list(rules)
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    voted = stored(measures(docs).select("*", failed.alias("base_failed"), *(c.cast("byte").alias(k) for k, c in rules.items())), "votes")
    patterns = stored(voted.where("not base_failed").groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    good, rates = _estimate(patterns, names)
    p_good = 1 / (1 + F.exp(-_log_odds(names, good, rates)))
    return voted.withColumn("p_good", p_good).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document of the corpus."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
