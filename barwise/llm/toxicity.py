"""Toxicity of documents by compression distance.

Two zstandard dictionaries are trained, one on what is typical of toxic texts and one on what is frequent in ordinary
ones, so that a word which only resembles a toxic one finds a match as long in the other. A window of a text that the
toxic dictionary compresses better than the ordinary one is a hit. A document's hits are weighed against those that a
toxic and an ordinary text of its length would have, and a calibrated curve turns that into a score. Windows are single
words: in longer ones the gain of one toxic word drowns in what the rest of the window happens to share with either
dictionary.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The model is fitted on at most this many labelled documents of each class, chosen by a hash of doc_id.
SAMPLED_DOCUMENTS = 4000
PIECES = 400
ORDINARY_PIECES = 4000
# How much more frequent in its own class a piece must be: a lower bound of the log ratio, two deviations down.
LEAST_RATIO = 1.5
REJECT_FROM = 0.7
# Words that a worker remembers, about 200 bytes each; it may live on and serve other steps.
REMEMBERED_WORDS = 1 << 17
# Log-likelihood ratios beyond this count as this: they are certain, and would bend the curve near its middle.
CERTAIN = 20.0

_WORD = re.compile(r"[^\W\d_]{4,}")
_WORD_BYTES = 64
_PREFIXES = (4, 5, 6, 8)
# Words are compared from their start: with three marks before each, no shorter match than mark and four letters counts.
_MARK = b"   "
# A run of zeros makes every frame compressible, so that zstandard never stores a window as it is.
_FILL = bytes(48)
# The compressor sizes its table of matches by the dictionary, and leaves out the dictionary's last bytes and whatever
# falls on a taken place. With bytes that no window has around the pieces, the table is large and all pieces are in it.
_BEFORE, _AFTER = b"\n" * (1 << 16), b"\n" * 16


def _parameters() -> zstandard.ZstdCompressionParameters:
    """Literals stay as they are, so lengths differ by what the dictionaries match and by nothing else."""
    return zstandard.ZstdCompressionParameters(
        min_match=7, target_length=1, strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=17,
        write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, hits per word of toxic and ordinary texts, and the curve over (1, log-likelihood ratio)."""

    toxic: bytes
    ordinary: bytes
    rates: tuple[float, float]
    curve: tuple[float, ...]


class WindowComparison:
    """Bytes that the toxic dictionary saves on a window over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(_BEFORE + d + _AFTER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=_parameters()).compress for d in (toxic, ordinary))
        self.known: dict[str, bool] = {}

    def is_hit(self, word: str) -> bool:
        hit = self.known.get(word)
        if hit is None:
            window = _MARK + word.encode()[:_WORD_BYTES] + _FILL
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            hit = self.known[word] = len(self.toxic(window)) + 1 < len(self.ordinary(window))
        return hit

    def hits(self, text: str) -> tuple[int, int]:
        """How many words of four letters or more are hits, and how many there are."""
        words = _WORD.findall(text.lower())
        return sum(map(self.is_hit, words)), len(words)


@functools.lru_cache(maxsize=1)
def comparison_of(toxic: bytes, ordinary: bytes) -> WindowComparison:
    """A worker's comparison, with the words it remembers from earlier tasks."""
    return WindowComparison(toxic, ordinary)


def _weights(rates: tuple[float, float]) -> tuple[float, float]:
    """What a hit and a word add to the log-likelihood ratio of a toxic text to an ordinary one."""
    toxic, ordinary = rates
    return float(np.log(toxic / ordinary)), ordinary - toxic


def _features(hits: np.ndarray, words: np.ndarray, rates: tuple[float, float]) -> np.ndarray:
    per_hit, per_word = _weights(rates)
    return np.stack([np.ones(len(hits)), np.clip(per_hit * hits + per_word * words, -CERTAIN, CERTAIN)], 1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beginnings of each document's words; ``before`` has a bit for each kind of word that stands before."""
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            found: dict[str, int] = {}
            last = ""
            for word in _WORD.findall((text.as_py() or "").lower()):
                bit = 1 << (hash_of(last) % 63)
                for n in _PREFIXES:
                    if n <= len(word):
                        found[word[:n]] = found.get(word[:n], 0) | bit
                last = word
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                 pa.array(found.values(), pa.int64())], ["piece", "toxic", "before"])


def hash_of(word: str) -> int:
    return sum(c * 31 ** i for i, c in enumerate(word.encode()[:12]))


def _typical(counts: DataFrame, n_toxic: int, n_ordinary: int) -> list[str]:
    """The pieces most typical of toxic texts, least typical first.

    Copies of one document repeat its words in the same places, so a piece counts at most once for each kind of word
    that stands before it, as estimated from the bits set.
    """
    set_bits = F.bit_count("before")
    places = F.when(set_bits < 60, -63 * F.log(1 - set_bits / 63)).otherwise(F.col("toxic"))
    k, j = F.least(F.col("toxic"), places), F.col("ordinary")
    ratio = (F.log((k + 0.5) / (n_toxic + 1)) - F.log((j + 0.5) / (n_ordinary + 1))
             - 2 * F.sqrt(1 / (k + 0.5) + 1 / (j + 0.5)))
    best = counts.select("piece", ratio.alias("ratio")).where(F.col("ratio") > LEAST_RATIO)
    return [r.piece for r in best.orderBy(F.desc("ratio"), "piece").limit(PIECES).collect()][::-1]


def _frequent(counts: DataFrame, typical: list[str]) -> list[str]:
    """The pieces found in most ordinary texts, rarest first, without those typical of toxic ones."""
    best = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "piece").limit(ORDINARY_PIECES + len(typical))
    left = set(typical)
    return [r.piece for r in best.select("piece").collect() if r.piece not in left][:ORDINARY_PIECES][::-1]


def _dictionary(pieces: list[str]) -> bytes:
    return b"".join(_MARK + p.encode() for p in pieces) or _MARK * 3


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps it finite on separable data."""
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        penalty = 0.1 * np.eye(x.shape[1])
        slope = x.T @ (y - p) - penalty @ curve
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return curve


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit dictionaries and curve on labelled documents that are not held out; None if a class has no document.

    A doc_id that is labelled more than once counts as toxic if any of its labels says so.
    """
    labels = labels.where("toxic is not null and doc_id is not null").where(~held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    classes = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)
               for c in (0, 1)]
    chosen = classes[0].unionAll(classes[1]).collect()
    if len({r.toxic for r in chosen}) < 2:
        return None
    # At most 2 * SAMPLED_DOCUMENTS rows of 12 bytes, whatever the corpus.
    chosen = F.broadcast(docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int"))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    counts = sample.mapInArrow(_pieces, "piece string, toxic int, before long").groupBy("piece").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"),
        F.bit_or(F.when(F.col("toxic") == 1, F.col("before")).otherwise(0)).alias("before"))
    counts = counts.where("toxic + ordinary > 3").persist()
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    typical = _typical(counts, sizes.get(1, 0), sizes.get(0, 0))
    toxic, ordinary = _dictionary(typical), _dictionary(_frequent(counts, typical))
    counts.unpersist()
    rows = np.array(_measured(sample, toxic, ordinary).select("hits", "words", "toxic").collect(), float)
    if len(rows) == 0:
        return None
    hits, words, label = rows.T
    rates = tuple(float((hits[label == c].sum() + 0.5) / (words[label == c].sum() + 1)) for c in (1, 0))
    return ToxicityModel(toxic, ordinary, rates, tuple(_fitted(_features(hits, words, rates), label)))


def _measured(docs: DataFrame, toxic: bytes, ordinary: bytes, with_text: bool = False) -> DataFrame:
    kept = [c for c in docs.columns if with_text or c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = comparison_of(toxic, ordinary)
        for batch in batches:
            found = [windows.hits(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array([h for h, _ in found], pa.int64()),
                 pa.array([n for _, n in found], pa.int64())], [*kept, "hits", "words"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.mapInArrow(measure, ", ".join([*fields, "hits long", "words long"]))


def _score(model: ToxicityModel) -> Column:
    base, slope = model.curve
    per_hit, per_word = _weights(model.rates)
    ratio = F.greatest(F.lit(-CERTAIN), F.least(F.lit(CERTAIN), per_hit * F.col("hits") + per_word * F.col("words")))
    return 1 / (1 + F.exp(-(base + slope * ratio)))


def scored(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` of every document: 0 to 1, higher is more likely toxic.

    Null and empty texts are scored as texts without words. Without a model every score is 0. Repeated rows are scored
    alike; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return _measured(docs, model.toxic, model.ordinary).select("doc_id", _score(model).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score under REJECT_FROM; all of them without a model."""
    if model is None:
        return docs
    measured = _measured(docs.drop("hits", "words"), model.toxic, model.ordinary, with_text=True)
    return measured.where(_score(model) < REJECT_FROM).drop("hits", "words")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with a mark on those held out from training."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    out = scored(docs, train(docs, labels))
    return out.select("doc_id", held_out().alias("held_out"), "score",
                      (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
