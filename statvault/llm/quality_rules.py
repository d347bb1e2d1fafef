"""Quality rules as weak supervision instead of a filter that every rule must pass.

Each rule votes for a text, against it or not at all. How far each can be trusted is estimated
from how the rules agree with one another (expectation maximisation), and a text is kept if
its votes make good quality likelier than not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statvault.llm.tables import written

SPACE = r"\x20\x09-\x0D"
PLAIN_WORD = rf"(?:^|[{SPACE}])[\p{{L}}\p{{M}}'-]+[.,;:?!]?(?=[{SPACE}]|$)"

# Scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the counts that rules look at; null texts count as empty.

    n_words; word_chars (characters in words); n_symbols (``#*$%&|<>``); n_dup_lines (lines
    with a word that equal an earlier one); n_repeat_words (words in runs of three that occur
    twice or more in the text, first ones included); n_upper (A-Z); n_shouts (``!!``);
    n_plain (words of letters alone, but for a closing punctuation mark); unspaced (whether half
    of the characters in words are of scripts without spaces).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    read = docs.select("doc_id", text.alias("text")).select(
        "doc_id", (F.length("text") - count(f"[{SPACE}]")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("n_upper"),
        count("!!").alias("n_shouts"), count(PLAIN_WORD).alias("n_plain"), lines.alias("lines"),
        # Few texts have any such character, and only these are counted.
        F.when(F.col("text").rlike(UNSPACED), 2 * count(UNSPACED) >= F.length("text") - count(f"[{SPACE}]"))
        .otherwise(False).alias("unspaced"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, f"[{SPACE}]+")).alias("words"))
    read = read.select(
        "doc_id", "word_chars", "n_symbols", "n_upper", "n_shouts", "n_plain", "unspaced",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = F.slice(F.transform("hashes", lambda x, i: F.xxhash64(
        x, F.get("hashes", i + 1), F.get("hashes", i + 2))), F.lit(1), F.greatest(
        F.lit(0), F.size("hashes") - 2))
    read = read.withColumn("runs", runs).drop("hashes")
    # Equal runs are neighbours once sorted. Few texts have any, so most are never sorted.
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))))
    read = read.withColumn("ordered", ordered).drop("runs")
    twice = F.filter("ordered", lambda x, i: (x["run"] == F.get("ordered", i - 1)["run"])
                     | (x["run"] == F.get("ordered", i + 1)["run"]))
    read = read.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("ordered")
    # A repeated run adds its three words, or those before the next repeated run begins.
    added = F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(
        F.get("at", i + 1) - x, F.lit(3))).cast("long"))
    n_repeat = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0))
    return read.withColumn("n_repeat_words", n_repeat.cast("long")).drop("at")


def base_failed() -> Column:
    """Texts of fewer than 50 words, or of which repeated runs make up more than half."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a measured text: 1 for it, -1 against it, 0 for no opinion.

    Most rules know one kind of bad text and say nothing about others; that a text has few
    symbols doesn't make it good.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    length, plain = F.col("word_chars") / words, F.col("n_plain") / words
    bad = {
        "symbols": F.col("n_symbols") / words >= 0.2,
        "symbol_share": F.col("n_symbols") / chars >= 0.05,
        "capitals": F.col("n_upper") / chars >= 0.3,
        "shouting": F.col("n_shouts") / words >= 0.1,
        "word_length": ~F.col("unspaced") & ((length < 2.5) | (length > 12)),
        "repeated_lines": F.col("n_dup_lines") / words >= 0.05,
        "repeated_words": F.col("n_repeat_words") / words >= 0.4,
    }
    return {"plain_words": F.when(F.col("unspaced"), 0).when(plain >= 0.8, 1).when(plain <= 0.6, -1)
            .otherwise(0),
            **{name: F.when(found, -1).otherwise(0) for name, found in bad.items()}}


def fit_rules(patterns: list[tuple[tuple[int, ...], int]],
              rounds: int = 50) -> tuple[float, list[float]]:
    """Estimate the share of good texts and how often each rule's votes are right.

    ``patterns`` are combinations of votes with the number of texts that have them. Rules start
    as right nine times in ten; ten such votes each stay in the count, so that no rule is ever
    held infallible.
    """
    accuracy = [0.9] * len(patterns[0][0]) if patterns else []
    good = 0.8
    for _ in range(rounds if patterns else 0):
        right, votes, mass, total = [9.0] * len(accuracy), [10.0] * len(accuracy), 8.0, 10.0
        for pattern, n in patterns:
            p = 1 / (1 + math.exp(-log_odds(good, accuracy, pattern)))
            mass, total = mass + n * p, total + n
            for rule, vote in enumerate(pattern):
                if vote:
                    votes[rule] += n
                    right[rule] += n * (p if vote > 0 else 1 - p)
        good, accuracy = mass / total, [r / v for r, v in zip(right, votes, strict=True)]
    return good, accuracy


def log_odds(good: float, accuracy: list[float], votes):
    """Log odds that a text with these votes (numbers or columns) is good."""
    odds = math.log(good / (1 - good))
    for a, vote in zip(accuracy, votes, strict=False):
        odds = odds + vote * math.log(a / (1 - a))
    return odds


def judge(docs: DataFrame) -> DataFrame:
    """Measures of each document, base_failed, its quality (0 to 1) and whether it is kept.

    One row per row of ``docs``, of which only doc_id and text are read; null and empty texts
    have no words and fail. What reaches the driver is one row for each combination of votes,
    at most three to the power of the number of rules.
    """
    rules = rule_votes()
    measured = written(measure(docs), "text-measures").withColumn("base_failed", base_failed())
    measured = measured.select("*", *[v.alias(f"vote_{k}") for k, v in rules.items()])
    votes = [f"vote_{k}" for k in rules]
    patterns = sorted((tuple(r)[:-1], r[-1]) for r in measured.groupBy(*votes).count().collect())
    good, accuracy = fit_rules(patterns)
    odds = F.lit(0.0) + log_odds(good, accuracy, [F.col(v) for v in votes])
    return (measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*votes))
