"""Language identification from word frequencies, backing off to character n-grams.

A word that the model knows adds the logarithm of its frequency in each language. An unseen
word is judged by its longest character n-grams that the model knows: those of 5 characters,
else those of 4, and so on down to single characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from statvault.llm.words import ALPHANUMERIC, Block, blocks, hash_spans

UNKNOWN = "und"
LONGEST_GRAM = 5


def word_grams(block: Block, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of ``length`` characters in some words, and each one's word."""
    chars = np.append(np.flatnonzero((block.raw & 0xC0) != 0x80), len(block.raw))
    first = np.searchsorted(chars, block.starts[words])
    counts = np.maximum(0, np.searchsorted(chars, block.ends[words]) - first - length + 1)
    at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return (hash_spans(block.raw, chars[at], chars[at + length]),
            np.repeat(np.arange(len(words)), counts))


class LanguageModel:
    """Log frequencies by language of known words (order 0) and n-grams (their length)."""

    def __init__(self, languages: list[str], prior: np.ndarray,
                 tables: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages, self.prior, self.tables = languages, prior, tables

    def _known(self, order: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes the table of ``order`` has, and their rows in it."""
        keys = self.tables[order][0]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        rows = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[rows] == hashes, rows

    def word_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Log frequency of each word in each language, and whether any part of it is known (else 0)."""
        scores = np.zeros((len(block.starts), len(self.languages)))
        known, rows = self._known(0, block.hashes())
        scores[known] = self.tables[0][1][rows[known]]
        unseen = np.flatnonzero(~known)
        for length in range(LONGEST_GRAM, 0, -1):
            if not len(unseen):
                break
            hashes, owners = word_grams(block, unseen, length)
            known, rows = self._known(length, hashes)
            owners, rows = owners[known], rows[known]
            counts = np.bincount(owners, minlength=len(unseen))
            found = counts > 0
            for i in range(len(self.languages)):
                sums = np.bincount(owners, self.tables[length][1][rows, i], len(unseen))
                scores[unseen[found], i] = sums[found] / counts[found]
            unseen = unseen[~found]
        any_known = np.ones(len(scores), bool)
        any_known[unseen] = False
        return scores, any_known

    def predict(self, block: Block) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its posterior probability and the share of known words.

        A word is known if the model knows it or any part of it.
        """
        if not self.languages:
            return [UNKNOWN] * len(block), np.zeros(len(block)), np.zeros(len(block))
        scores, any_known = self.word_scores(block)
        texts = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        known = np.bincount(texts, any_known, len(block)) / np.maximum(np.diff(block.bounds), 1)
        sums = np.zeros((len(block.starts) + 1, len(self.languages)))
        np.cumsum(scores, axis=0, out=sums[1:])
        logs = sums[block.bounds[1:]] - sums[block.bounds[:-1]] + self.prior
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        lettered = [_has_letter(block, i) for i in range(len(block))]
        best = odds.argmax(axis=1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)],
                np.where(lettered, odds.max(axis=1), 0.0), known)


def _has_letter(block: Block, text: int) -> bool:
    for at in range(block.bounds[text], block.bounds[text + 1]):
        if any(map(str.isalpha, block.words(at, at + 1)[0])):
            return True
    return False


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False).astype(str)
        for block in blocks(batch.column(1), ALPHANUMERIC):
            own = langs[block.first:block.first + len(block)]
            texts = np.repeat(np.arange(len(block)), np.diff(block.bounds))
            every = np.arange(len(block.starts))
            for order in range(LONGEST_GRAM + 1):
                hashes, owners = (word_grams(block, every, order) if order
                                  else (block.hashes(), every))
                for lang in np.unique(own):
                    values, counts = np.unique(hashes[(own == lang)[texts[owners]]],
                                               return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values), pa.string()),
                         pa.array(np.full(len(values), order, np.int32)),
                         pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                        ["lang", "order", "gram", "uses"])


def fit(docs: DataFrame, max_docs: int = 4000, max_grams: int = 100_000) -> LanguageModel:
    """Learn word and n-gram frequencies from ``docs`` (text, lang).

    At most about ``max_docs`` documents a language are read, picked by a hash of their text.
    ``max_grams`` words, and as many n-grams of each length, are kept: both bound the model. Each
    language has an equal share of them for its most frequent ones, however small it is. Rows without lang or text are left out; without any row the model knows nothing.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.empty(0), {})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, max_docs / n))])
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)
    by_lang = (docs.where(picked).mapInArrow(_count_grams, "lang string, order int, gram long, uses long")
               .groupBy("order", "gram", "lang").agg(F.sum("uses").alias("uses"))).persist()
    frequent = W.partitionBy("order", "lang").orderBy(F.desc("uses"), "gram")
    chosen = (by_lang.withColumn("rank", F.row_number().over(frequent))
              .where(F.col("rank") <= max(1, max_grams // len(counts))).select("order", "gram").distinct())
    grams = by_lang.join(chosen, ["order", "gram"], "left_semi").groupBy("order", "gram").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "uses"))).alias("by_lang"))
    languages = sorted(counts)
    columns = [F.coalesce(F.element_at("by_lang", F.lit(x)), F.lit(0)).alias(f"c{i}")
               for i, x in enumerate(languages)]
    grams = grams.select("order", "gram", *columns).persist()
    tables = {}
    for order in range(LONGEST_GRAM + 1):
        top = grams.where(F.col("order") == order).drop("order").toArrow()
        uses = np.column_stack([top[f"c{i}"].to_numpy() for i in range(len(languages))]) + 0.5
        keys = top["gram"].to_numpy().view(np.uint64)
        at = np.argsort(keys)
        tables[order] = keys[at], np.log(uses / uses.sum(axis=0))[at].astype(np.float32)
    grams.unpersist()
    by_lang.unpersist()
    sizes = np.array([counts[x] for x in languages], float)
    return LanguageModel(languages, np.log(sizes / sizes.sum()), tables)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the
    model has learnt nothing. Any columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], [np.empty(0)]
            for block in blocks(batch.column(batch.schema.get_field_index("text")), ALPHANUMERIC):
                found, odds, _ = shared.value.predict(block)
                langs += found
                scores.append(odds)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(np.concatenate(scores))],
                [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, schema)


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_known: float = 0.5) -> DataFrame:
    """``docs`` without texts whose language can't be told: null ones, and those without a letter
    or with fewer than ``least_known`` of their words known to the model in any part.

    A text in a script that the model has never seen goes, for example. If the model has learnt
    nothing, every text with a letter stays. All columns stay as they are.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")
    # Numbered while they pass through, as mapInArrow can't take names with dots.
    numbered = docs.toDF(*[str(i) for i in range(len(docs.columns))])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.empty(0, bool)]
            for block in blocks(batch.column(text), ALPHANUMERIC):
                found, _, known = shared.value.predict(block)
                kept.append((np.array(found, object) != UNKNOWN) & (known >= least_known))
            yield batch.filter(pa.array(np.concatenate(kept)))

    return numbered.mapInArrow(keep, numbered.schema).toDF(*docs.columns)
