"""Quality and toxicity of documents from weak labels.

Heuristic labellers vote on every document, each on one symptom: too many symbols, capitals, repeated
words and so on for quality, insults for toxicity.  Their votes overlap and none is right alone.
Expectation maximisation estimates from the vote patterns of all documents how often each labeller
votes on good and on bad ones, and so how likely a document is bad given its votes.  These posteriors
train a linear scorer over hashed words, word shapes and votes, which judges every document.

The listed insults are English.  For other languages two labellers look for word stems (the first
``STEM`` letters) that labelled toxic documents use far more often than labelled clean ones.  The stems
come from ``LABELLED_DOCUMENTS`` labelled documents at most; without labels these labellers never vote.

The vote patterns are counted over all documents.  The scorer is fitted on about ``FIT_DOCUMENTS`` of them, with
``FIT_WORDS`` distinct words in all at most, chosen by a hash of id and text.  Texts that are null or hold no word get no vote.  Every row is
judged, repeated rows and rows without an id included; an empty table fits a scorer that keeps all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common, hashing

FIT_DOCUMENTS, FIT_WORDS = 6_000, 8_000_000
LABELLED_DOCUMENTS = 20_000
STEM = 5
# A toxic stem stands in so many labelled toxic documents, and is so many times as frequent in them as in clean ones.
STEM_DOCUMENTS, STEM_RATIO = 10, 20
WORD_FEATURES, SHAPES = 1 << 16, 64
QUALITY = ("symbols", "capitals", "marks", "bars", "repeats", "monotony")
TOXICITY = ("insulted", "insulted_again", "insult_share", "stems", "stem_share")
LABELLERS = QUALITY + TOXICITY

# Common English insults.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [0x20, *range(0x09, 0x0E)])
_UPPER, _LOWER = (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 97) & (_BYTE <= 122)
_DIGIT, _FOREIGN = (_BYTE >= 48) & (_BYTE <= 57), _BYTE >= 128
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~(_UPPER | _LOWER | _DIGIT)
_RARE = np.isin(_BYTE, list(b"#$%&*<=>@[\\]^_`{|}~"))


NO_STEMS = np.zeros(0, np.uint64)
_BETWEEN_LETTERS = ~(_UPPER | _LOWER | _FOREIGN)


@dataclass
class Described:
    """What a block of texts shows: votes, shares of word shapes, and hashed words (flat, by text)."""

    votes: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    text: np.ndarray


def stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the first letters of words."""
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(STEM, len(data)))
    return hashing.span_hashes(data, starts, np.minimum(letters[np.searchsorted(letters, starts) + STEM], ends))


def describe(column: pa.Array, toxic_stems: np.ndarray = NO_STEMS, insults: tuple[str, ...] = INSULTS) -> Described:
    data, offsets = common.text_bytes(column)
    n = len(column)
    starts, ends, text = hashing.words(data, offsets, _SPACE)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
        return sums[ends] - sums[starts]

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, flags, n) / np.maximum(words, 1)

    words, size = np.bincount(text, minlength=n), ends - starts
    upper, lower, digit, symbol, foreign = map(count, (_UPPER, _LOWER, _DIGIT, _SYMBOL, _FOREIGN))
    hashes = hashing.span_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    first = np.ones(len(order), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct, owner = hashes[order][first], text[order][first]

    # Insults count as words of letters, whatever marks stand around them.
    inner, inner_ends, inner_text = hashing.words(data, offsets, _BETWEEN_LETTERS)
    listed = np.frombuffer(" ".join(insults).encode(), np.uint8)
    at, to, _ = hashing.words(listed, np.array([0, len(listed)]), _SPACE)
    found = np.isin(hashing.span_hashes(data, inner, inner_ends), hashing.span_hashes(listed, at, to))
    insulted = np.bincount(inner_text, found, n)
    stemmed = np.bincount(inner_text, np.isin(stems(data, inner, inner_ends), toxic_stems), n)

    letters = np.bincount(text, upper + lower, n)
    votes = np.stack([
        np.bincount(text, count(_RARE), n) > 0.03 * np.maximum(np.diff(offsets), 1),
        np.bincount(text, upper, n) > 0.5 * np.maximum(letters, 1),
        share(symbol >= 2) > 0.2,
        share(symbol == size) > 0.1,
        share(again) > 0.3,
        (np.bincount(owner, minlength=n) < 0.25 * words) & (words >= 40),
        insulted >= 1,
        insulted >= 2,
        insulted > 0.002 * words,
        (stemmed >= 1) & (stemmed > 0.003 * words),
        (stemmed >= 2) & (stemmed > 0.008 * words),
    ], axis=1)
    shape = (np.minimum(symbol, 3) * 16 + (upper > 0) * 8 + (lower > 0) * 4 + (digit > 0) * 2 + again).astype(np.int64)
    shapes = np.bincount(text * SHAPES + shape, minlength=n * SHAPES).reshape(n, SHAPES) / np.maximum(words, 1)[:, None]
    return Described(votes, shapes, (distinct % np.uint64(WORD_FEATURES)).astype(np.int32), owner)


def expectation_maximisation(votes: np.ndarray, weight: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely the documents of each vote pattern are bad (``weight`` documents have the pattern)."""
    bad = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        on_bad, on_good = (((votes.T * (weight * side)).sum(axis=1) + 0.5) / ((weight * side).sum() + 1.0)
                           for side in (bad, 1 - bad))
        prior = ((weight * bad).sum() + 1) / (weight.sum() + 2)
        odds = np.log(prior / (1 - prior)) + np.where(
            votes, np.log(on_bad / on_good), np.log((1 - on_bad) / (1 - on_good))).sum(axis=1)
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad


@dataclass
class Scorer:
    """Linear weights over hashed words, word shapes, votes and a constant."""

    words: np.ndarray
    dense: np.ndarray
    used: tuple[int, ...]

    def dense_features(self, seen: Described) -> np.ndarray:
        return np.hstack([4 * seen.shapes, 4.0 * seen.votes[:, self.used], np.ones((len(seen.votes), 1))])

    def probability(self, seen: Described) -> np.ndarray:
        n = len(seen.votes)
        scale = np.sqrt(np.maximum(np.bincount(seen.text, minlength=n), 1))
        odds = np.bincount(seen.text, self.words[seen.words], n) / scale + self.dense_features(seen) @ self.dense
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def fit(self, seen: Described, target: np.ndarray, rounds: int = 150, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Logistic regression by adaptive gradient steps."""
        n, dense = max(len(target), 1), self.dense_features(seen)
        scale = np.sqrt(np.maximum(np.bincount(seen.text, minlength=len(target)), 1))
        steps = np.full(len(self.words), 1e-8), np.full(len(self.dense), 1e-8)
        for _ in range(rounds):
            off = (self.probability(seen) - target) / n
            for weights, slope, step in (
                    (self.words, np.bincount(seen.words, (off / scale)[seen.text], len(self.words)), steps[0]),
                    (self.dense, dense.T @ off, steps[1])):
                slope = slope + decay * weights
                step += slope ** 2
                weights -= rate * slope / np.sqrt(step)


@dataclass
class Model:
    """The scorers of quality and toxicity, and the toxic stems that their labellers look for."""

    quality: Scorer
    toxicity: Scorer
    toxic_stems: np.ndarray

    def probabilities(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How likely each text is of low quality, and toxic."""
        seen = describe(column, self.toxic_stems)
        return self.quality.probability(seen), self.toxicity.probability(seen)


def learn_stems(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Stems that are typical of toxic documents, from ``labels`` (doc_id, toxic 0 or 1)."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    # Copies of one text would make all its words look typical.
    rows = docs.join(F.broadcast(rows), "doc_id").dropDuplicates(["text"]).select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            data, offsets = common.text_bytes(batch.column("text"))
            starts, ends, text = hashing.words(data, offsets, _BETWEEN_LETTERS)
            pairs, times = np.unique(np.stack([text.astype(np.uint64), stems(data, starts, ends)]), axis=1, return_counts=True)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[pairs[0].astype(np.int64)] > 0
            yield pa.RecordBatch.from_pydict({"stem": pairs[1].view(np.int64), "documents": toxic.astype(np.int64),
                                              "toxic": times * toxic, "clean": times * ~toxic})

    counts = common.mapped(rows, count, "stem long, documents long, toxic long, clean long").groupBy("stem").agg(
        *[F.sum(c).alias(c) for c in ("documents", "toxic", "clean")])
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    typical = counts.join(F.broadcast(total.toDF("all_toxic", "all_clean"))).where(
        (F.col("documents") >= STEM_DOCUMENTS)
        & (F.col("toxic") * F.col("all_clean") > STEM_RATIO * (F.col("clean") + 1) * F.col("all_toxic")))
    return np.sort(np.array([row["stem"] for row in typical.select("stem").collect()], np.int64).view(np.uint64))


def sampled(docs: DataFrame, toxic_stems: np.ndarray) -> Described:
    """What a bounded number of documents shows, described by the tasks and gathered here."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            seen = describe(batch.column("text"), toxic_stems)
            ends = np.searchsorted(seen.text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "pattern": seen.votes @ (1 << np.arange(len(LABELLERS))),
                "shapes": pa.array(list(seen.shapes), pa.list_(pa.float64())),
                "words": pa.ListArray.from_arrays(ends, seen.words)})

    rows = common.mapped(docs, show, "pattern long, shapes array<double>, words array<int>").toArrow().combine_chunks()
    sizes = np.array([len(words) for words in rows["words"]], np.int64)
    flat = [chunk.flatten().to_numpy() for column in (rows["shapes"], rows["words"]) for chunk in column.chunks]
    shapes, words = flat if flat else (np.zeros(0), np.zeros(0, np.int32))
    votes = (rows["pattern"].to_numpy()[:, None] >> np.arange(len(LABELLERS)) & 1).astype(bool)
    return Described(votes, shapes.reshape(-1, SHAPES), words, np.repeat(np.arange(len(votes)), sizes))


def hash_limit(share: float) -> int:
    """The 64-bit hash up to which ``share`` of all hashes lie, however small the share."""
    return min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63


def fit(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """The scorers, fitted on the documents themselves; ``labels`` (doc_id, toxic) give the toxic stems."""
    docs = common.texts(docs, id_col, text_col)
    toxic_stems = NO_STEMS if labels is None else learn_stems(docs, labels)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            seen = describe(batch.column("text"), toxic_stems)
            yield pa.RecordBatch.from_pydict({"pattern": seen.votes @ (1 << np.arange(len(LABELLERS))),
                                              "words": np.bincount(seen.text, minlength=batch.num_rows)})

    # One row per pattern of votes: their number depends on the labellers alone.
    counted = common.mapped(docs, vote, "pattern long, words long").groupBy("pattern").agg(
        F.count("*").alias("documents"), F.sum("words").alias("words")).collect()
    patterns = np.array([row["pattern"] for row in counted], np.int64)
    votes = (patterns[:, None] >> np.arange(len(LABELLERS)) & 1).astype(bool)
    weight = np.array([row["documents"] for row in counted], float)

    share = min(1.0, FIT_DOCUMENTS / max(weight.sum(), 1), FIT_WORDS / max(sum(row["words"] for row in counted), 1))
    seen = sampled(docs.where(F.xxhash64("doc_id", "text") <= hash_limit(share)).limit(2 * FIT_DOCUMENTS), toxic_stems)
    if weight.sum() and not len(seen.votes):
        raise ValueError("no document was chosen to fit the scorers on")
    keys = seen.votes @ (1 << np.arange(len(LABELLERS)))
    scorers = {}
    for name, own in (("quality", QUALITY), ("toxicity", TOXICITY)):
        used = tuple(LABELLERS.index(x) for x in own)
        bad = dict(zip(patterns.tolist(), expectation_maximisation(votes[:, used], weight)))
        scorers[name] = Scorer(np.zeros(WORD_FEATURES), np.zeros(SHAPES + len(used) + 1), used)
        scorers[name].fit(seen, np.array([bad[k] for k in keys.tolist()]))
    return Model(**scorers, toxic_stems=toxic_stems)


def judge(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the probabilities ``low_quality`` and ``toxic``, and ``kept``: neither is over a half."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            low, toxic = model.probabilities(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "low_quality": low, "toxic": toxic,
                                              "kept": (low <= 0.5) & (toxic <= 0.5)})

    return common.mapped(
        common.texts(docs, id_col, text_col), score, "doc_id long, low_quality double, toxic double, kept boolean")


def keep_good(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows whose text is neither of low quality nor toxic, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches, column=text_col):
            yield batch.filter(pa.array(np.maximum(*model.probabilities(batch.column(text_col).fill_null(""))) <= 0.5))

    return common.mapped(docs, keep, docs.schema)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the scorers on the documents and judge all of them."""
    docs = common.table(spark, tables_dir, "documents")
    return judge(docs, fit(docs, common.table(spark, tables_dir, "labels")))
