"""Toxicity scores from weak supervision.

Terms that labelled toxic texts have far more often than clean ones are dealt to lexicons, each
of which is a voter, beside patterns such as shouting. A generative model estimates how often
each voter speaks up in toxic and in clean texts and which voters depend on one another; it turns
the votes on every text, labelled or not, into the probability that it is toxic. A linear
classifier of single terms is then trained on these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.llm.tables import text_key, written
from statvault.llm.words import ALPHANUMERIC, Block, blocks, hash_spans, mix

STARTS = (4, 5, 6)  # lengths of word starts that count as terms, beside whole words
PANELS = 2  # lexicons for each kind of term
PATTERNS = ("capitals", "shouting", "masked_letters")
VOTERS = (1 + len(STARTS)) * PANELS + len(PATTERNS)
_SYMBOLS = np.isin(np.arange(256), list(b"*#@$%"))
_LETTERS = np.isin(np.arange(256) | 0x20, np.arange(0x61, 0x7B)) | (np.arange(256) >= 0x80)


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block and of their starts, and the text that each is in."""
    chars = np.append(np.flatnonzero((block.raw & 0xC0) != 0x80), len(block.raw))
    first = np.searchsorted(chars, block.starts)
    size = np.searchsorted(chars, block.ends) - first
    text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    starts, ends, kinds, owners = [block.starts], [block.ends], [np.zeros(len(size), np.uint64)], [text]
    for kind, length in enumerate(STARTS, 1):
        long = size >= length
        starts.append(block.starts[long])
        ends.append(chars[first[long] + length])
        kinds.append(np.full(len(ends[-1]), kind, np.uint64))
        owners.append(text[long])
    hashes = hash_spans(block.raw, np.concatenate(starts), np.concatenate(ends))
    # The two lowest bits tell the kind.
    return (hashes & ~np.uint64(3)) | np.concatenate(kinds), np.concatenate(owners)


def patterns(block: Block) -> np.ndarray:
    """For each text, whether it has each of PATTERNS."""
    def count(found: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(found))
        return sums[np.append(block.text_starts[1:], len(block.raw))] - sums[block.text_starts]

    raw = block.raw
    capital, letter = (raw >= 0x41) & (raw <= 0x5A), _LETTERS[raw]
    double, masked = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    double[1:] = (raw[1:] == 0x21) & (raw[:-1] == 0x21)
    masked[1:-1] = _SYMBOLS[raw[1:-1]] & letter[:-2] & letter[2:]
    words = np.diff(block.bounds)
    return np.column_stack([count(capital) > 0.3 * np.maximum(count(letter), 1), count(double) > 0.1 * words,
                            count(masked) > 0])


def _unique_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found, owners = terms(block)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], owners[new]


def _known(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``hashes`` are among the sorted ``keys``, and where."""
    at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
    return (keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)), at


def _text_counts(texts: DataFrame, keys: np.ndarray | None = None) -> DataFrame:
    """In how many ``texts`` each term is (only those of ``keys``, if given): term, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), ALPHANUMERIC):
                found = _unique_terms(block)[0]
                if keys is not None:
                    found = found[_known(keys, found)[0]]
                values, counts = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["term", "n"])

    return texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 4_000,
                  evidence: float = 15.0, evidence_share: float = 0.04) -> np.ndarray:
    """Hashes, sorted, of terms that mark toxic texts.

    ``labels`` has doc_id and label (1 for toxic, 0 for clean). At most about ``max_rows`` texts of
    each label are read, picked by a hash of their id; equal ones count once. A term is taken if
    toxic texts have it ten times as often as clean ones and the log-likelihood ratio is at least
    ``evidence`` and ``evidence_share`` for each toxic text, as near copies of a text repeat its
    harmless words too. The ``max_terms`` with the highest ratio are kept.
    """
    sizes = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return np.empty(0, np.uint64)
    share = F.when(F.col("label") == 1, max_rows / sizes[1]).otherwise(max_rows / sizes[0])
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # Two times max_rows rows of two numbers: small enough for every task, so texts needn't move.
    sample = written(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                     .select("text", "label").distinct(), "labelled-texts")
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic = _text_counts(sample.where("label = 1")).where("n > 2").toArrow()
    keys = toxic["term"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, in_toxic = keys[order], toxic["n"].to_numpy()[order].astype(float)
    clean = _text_counts(sample.where("label = 0"), keys).toArrow()
    in_clean = np.zeros(len(keys))
    in_clean[np.searchsorted(keys, clean["term"].to_numpy().view(np.uint64))] = clean["n"].to_numpy()
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return np.empty(0, np.uint64)
    expected = (in_toxic + in_clean) / (n_toxic + n_clean)
    ratio = 2 * (in_toxic * np.log(in_toxic / (expected * n_toxic))
                 + in_clean * np.log(np.maximum(in_clean, 1e-9) / (expected * n_clean)))
    often = (in_toxic + 0.5) / (n_toxic + 1) >= 10 * (in_clean + 0.5) / (n_clean + 1)
    taken = np.flatnonzero(often & (ratio >= max(evidence, evidence_share * n_toxic)))
    return np.sort(keys[taken[np.argsort(-ratio[taken], kind="stable")[:max_terms]]])


def voter_of(keys: np.ndarray) -> np.ndarray:
    """The lexicon that each term is in: its kind, and a panel by its hash."""
    return ((keys & np.uint64(3)) * np.uint64(PANELS) + mix(keys) % np.uint64(PANELS)).astype(np.int64)


def find_signs(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """doc_id, text_key, signs (terms of the lexicon and patterns in the text) and votes (a bit each)."""
    voters = voter_of(lexicon)
    first_pattern = (1 + len(STARTS)) * PANELS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), ALPHANUMERIC):
                found, owners = terms(block)
                known, at = _known(lexicon, found)
                pairs = np.unique(np.column_stack([owners[known], at[known]]), axis=0)
                text, kind = np.nonzero(patterns(block))
                pairs = np.vstack([pairs, np.column_stack([text, len(lexicon) + kind])]).astype(np.int64)
                pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                votes = np.zeros(len(block), np.int64)
                by = np.append(voters, first_pattern + np.arange(len(PATTERNS)))[pairs[:, 1]]
                np.bitwise_or.at(votes, pairs[:, 0], np.int64(1) << by)
                offsets = np.searchsorted(pairs[:, 0], np.arange(len(block) + 1)).astype(np.int32)
                rows = slice(block.first, block.first + len(block))
                signs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs[:, 1].astype(str), pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], signs, pa.array(votes)],
                    ["doc_id", "text_key", "signs", "votes"])

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, signs array<string>, votes long")


@dataclass
class LabelModel:
    """How voters behave in clean (0) and toxic (1) texts.

    Voters form a tree: each depends on the class and on its parent, the voter that it is most
    tied to within classes.
    """

    toxic: float  # share of toxic texts
    parents: np.ndarray  # -1 for the first voter
    speaks: np.ndarray  # [class, voter, vote of its parent]: how often it votes for toxic

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of being toxic for rows of votes (0 or 1)."""
        above = np.where(self.parents >= 0, votes[:, self.parents], 0)
        p = self.speaks[:, np.arange(votes.shape[1]), above]
        logs = np.log(np.where(votes == 1, p, 1 - p)).sum(axis=2)
        odds = logs[1] - logs[0] + np.log(self.toxic / (1 - self.toxic))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _tree(ties: np.ndarray) -> np.ndarray:
    """Parents in the spanning tree with the strongest ties."""
    parents, best, inside = np.full(len(ties), -1), ties[0].copy(), np.zeros(len(ties), bool)
    inside[0], near = True, np.zeros(len(ties), int)
    for _ in range(len(ties) - 1):
        new = int(np.argmax(np.where(inside, -np.inf, best)))
        inside[new], parents[new] = True, near[new]
        closer = ties[new] > best
        best, near = np.where(closer, ties[new], best), np.where(closer, new, near)
    return parents


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 30) -> LabelModel:
    """Expectation maximisation over vote patterns, their counts and labels (-1 where unknown).

    Known labels stay as they are; the first round learns from them alone.
    """
    votes, known = votes.astype(float), labels >= 0
    toxic = np.where(known, labels, 0.0)
    weight = counts * known
    model = None
    for _ in range(rounds):
        total, speaks, ties = [], [], 0.0
        for share in ((1 - toxic) * weight, toxic * weight):
            n = share.sum() + 2
            one = (share @ votes + 0.1) / (n - 1.8)
            both = ((votes * share[:, None]).T @ votes + 0.2 * np.outer(one, one)) / (n - 1.8)
            cells = np.stack([both, one[:, None] - both, one[None] - both, 1 - one[:, None] - one[None] + both])
            apart = np.stack([np.outer(one, one), np.outer(one, 1 - one), np.outer(1 - one, one),
                              np.outer(1 - one, 1 - one)])
            cells = np.maximum(cells, 1e-12)
            ties = ties + n * (cells * np.log(cells / apart)).sum(axis=0)
            total.append(n)
            speaks.append((share, one))
        parents = _tree(ties)
        table = np.empty((2, votes.shape[1], 2))
        for y, (share, one) in enumerate(speaks):
            for i, parent in enumerate(parents):
                for vote in (0, 1):
                    rows = share * (votes[:, parent] == vote) if parent >= 0 else share
                    # One text that behaves like all others keeps rare cases from being certain.
                    table[y, i, vote] = (rows @ votes[:, i] + one[i]) / (rows.sum() + 1)
        model = LabelModel(total[1] / sum(total), parents, np.clip(table, 1e-6, 1 - 1e-6))
        toxic = np.where(known, labels, model.posterior(votes.astype(int)))
        weight = counts
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, max_sets: int = 200_000, **options) -> DataFrame:
    """The probability that each text is toxic: doc_id, text_key, weak_label and score.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1; other rows are left out) for
    some of them. weak_label is what the voters say together. Null and empty texts have no signs
    and the score that goes with none. Without toxic and clean labels nothing can be learnt and all
    scores are 0. The classifier learns from about ``max_sets`` different sets of signs at most, each
    weighted by its number of texts; ``options`` go to :func:`learn_lexicon`.
    """
    labels = (labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label")))
    lexicon = learn_lexicon(docs, labels, **options)
    found = written(find_signs(docs, lexicon), "toxic-signs")
    if not len(lexicon):
        return found.select("doc_id", "text_key", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("score"))
    sets = written(found.join(labels, "doc_id", "left").groupBy("signs", "votes", "label")
                   .agg(F.count("*").alias("n")), "sign-sets")
    # At most three rows for each combination of votes.
    seen = sets.groupBy("votes", F.coalesce("label", F.lit(-1)).alias("label")).agg(
        F.sum("n").alias("n"), F.count("*").alias("sets")).toPandas()
    votes = (seen["votes"].to_numpy()[:, None] >> np.arange(VOTERS)) & 1
    model = fit_label_model(votes, seen["n"].to_numpy(float), seen["label"].to_numpy())
    weak = dict(zip(seen["votes"].tolist(), model.posterior(votes).tolist(), strict=True))
    judged = F.broadcast(docs.sparkSession.createDataFrame(list(weak.items()), "votes long, weak_label double"))

    vectors = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(len(lexicon) + len(PATTERNS))], "signs", "features", binary=True)
    share = max_sets / max(1, int(seen["sets"].sum()))
    sure = F.coalesce(F.col("label").cast("double"), "weak_label")
    rows = (sets.where(F.pmod(F.xxhash64("signs"), F.lit(1 << 20)) < share * (1 << 20)).join(judged, "votes")
            .select("signs", F.explode(F.array(F.struct(F.lit(1.0).alias("toxic"), (sure * F.col("n")).alias("weight")),
                                               F.struct(F.lit(0.0).alias("toxic"), ((1 - sure) * F.col("n")).alias("weight"))))
                    .alias("row"))
            .select("signs", "row.*").where("weight > 1e-9"))
    classifier = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=1e-5, standardization=False,
                                    maxIter=50).fit(vectors.transform(rows))
    scored = classifier.transform(vectors.transform(found.join(judged, "votes")))
    return scored.select("doc_id", "text_key", "weak_label", vector_to_array("probability")[1].alias("score"))
