"""Near-duplicate documents by min-max hashing of their word shingles.

Each hash function gives two signature values, the smallest and the largest hash of the document's shingles, so a
signature costs half the hash evaluations. Both agree between two documents with the probability of their Jaccard
similarity. Signatures are cut into bands; documents that share a band are candidates, and every link is confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.bytetext import RunningHash, mixed, text_chunks, whole_groups
from barwise.llm.components import components
from barwise.llm.storage import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# 32 bands of two minima and two maxima: a pair at similarity 0.75 shares no band once in 190,000 times.
HASHES = 64
BANDS = 32
# Where hubs leave groups apart, finer signatures choose the pairs to confirm. They estimate a similarity of 0.75 with a
# deviation of 0.0135, or 0.019 for small sets, whose minima and maxima depend on each other; the least estimates lie
# more than four deviations below 0.75.
FINE_HASHES = 512
LEAST_ESTIMATE = 0.69
SMALL_SET, LEAST_SMALL_ESTIMATE = 32, 0.66
_BLOCK_BYTES = 1 << 24
# Members of a band that are compared in one task, about 1.3 KB each; larger bands are dealt out in blocks.
BLOCK_ROWS = 4096

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words start."""
    word = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word
    before[starts] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word
    after[starts] = False
    first = np.flatnonzero(word & ~before[:-1])
    end = np.flatnonzero(word & ~after[1:]) + 1
    return RunningHash(_LOWER[data]).of(first, end), np.searchsorted(first, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; one for a text of fewer words, none without words."""
    hashes, at = word_hashes(data, starts)
    run = RunningHash(hashes)
    first = np.arange(max(0, len(hashes) - words + 1))
    shingles = run.of(first, first + words)
    short = run.of(at[:-1], at[1:])
    return [np.unique(shingles[a : b - words + 1]) if b - a >= words else short[i : i + 1][: b - a]
            for i, (a, b) in enumerate(zip(at[:-1], at[1:]))]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set: equal sets share it."""
    total = np.array([len(shingles), mixed(shingles).sum(dtype=np.uint64)], np.uint64)
    return int(mixed(total[1:] + mixed(total[:1]))[0].view(np.int64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per (non-empty) set: its smallest, then its largest value under each hash function."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat = np.concatenate(sets)
    out = np.empty((2 * HASHES, len(sets)), np.uint32)
    for i, multiplier in enumerate(_multipliers()):
        values = ((flat * multiplier) >> np.uint64(32)).astype(np.uint32)
        out[i] = np.minimum.reduceat(values, starts)
        out[HASHES + i] = np.maximum.reduceat(values, starts)
    return out.T


def _bands(signature: np.ndarray) -> np.ndarray:
    per_band = HASHES // BANDS
    low = signature[:, :HASHES].reshape(-1, BANDS, per_band)
    high = signature[:, HASHES:].reshape(-1, BANDS, per_band)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), low.shape[:2])
    for values in (low, high):
        for i in range(per_band):
            key = mixed(key + values[:, :, i] + np.uint64(1))
    return key.view(np.int64)


SIGNED = "doc_id long, row_key long, n_shingles long, set_id long, bands array<long>"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in text_chunks(batch.column("text")):
            sets = shingle_sets(data, starts)
            full = np.array([len(s) > 0 for s in sets])
            bands = _bands(signatures([s for s in sets if len(s)])) if full.any() else np.zeros((0, BANDS), np.int64)
            offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), batch.column("row_key").slice(first, len(sets)),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))],
                ["doc_id", "row_key", "n_shingles", "set_id", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in text_chunks(batch.column("text")):
            sets = shingle_sets(data, starts)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
            table = pa.table({"wanted": batch.column("wanted").slice(first, len(sets)),
                              "set_id": pa.array([set_id(s) for s in sets], pa.int64()), "shingles": shingles})
            yield from table.to_batches()


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte of the smallest and of the largest value of each set under each fine hash function."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1024):
            batch = whole.slice(at, 1024)
            shingles = batch.column("shingles")
            starts = shingles.offsets.to_numpy()[:-1] - shingles.offsets[0].as_py()
            flat = shingles.flatten().to_numpy().view(np.uint64)
            fine = np.empty((len(starts), 2 * FINE_HASHES), np.uint8)
            for i in range(FINE_HASHES):
                values = mixed(flat ^ mixed(np.array([i + 1], np.uint64)))
                fine[:, i] = np.minimum.reduceat(values, starts) & np.uint64(255)
                fine[:, FINE_HASHES + i] = np.maximum.reduceat(values, starts) & np.uint64(255)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array(np.diff(shingles.offsets.to_numpy()).astype(np.int64)),
                 pa.array([row.tobytes() for row in fine], pa.binary())], ["set_id", "n_shingles", "fine"])


def _in_blocks(apart: DataFrame) -> DataFrame:
    """Members of bands by the ``block`` they are compared in: those that ask there with those that answer there.

    All members answer and those outside the band's largest group ask. Both are dealt out, and every part that asks
    meets every part that answers in a block of its own.
    """
    asking, parts = (F.ceil(F.col(n) / BLOCK_ROWS) for n in ("n_outside", "n_members"))
    place, zero = F.xxhash64("set_id"), F.lit(0).cast("long")
    apart = apart.withColumns({"parts": parts, "asks_in": F.pmod(place, asking), "answers_in": F.pmod(place, parts)})
    answers = F.transform(F.sequence(zero, asking - 1), lambda i: i * F.col("parts") + F.col("answers_in"))
    asks = F.transform(F.sequence(zero, F.col("parts") - 1), lambda i: F.col("asks_in") * F.col("parts") + i)
    met = F.when(F.col("outside"), F.array_union(answers, asks)).otherwise(answers)
    apart = apart.withColumn("part", F.explode(met))
    return apart.select(
        F.xxhash64("band", "part").alias("block"), "band", "set_id", "root", "n_shingles", "fine", "bands", "outside",
        (F.col("outside") & (F.floor(F.col("part") / F.col("parts")) == F.col("asks_in"))).alias("asks"),
        (F.col("part") % F.col("parts") == F.col("answers_in")).alias("answers"))


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a band whose groups differ and whose fine signatures agree; each pair in its first common band only."""
    for table in whole_groups(batches, "block", 1024):
        block, band, ids, root, size, outside, asks, answers = (table.column(c).to_numpy() for c in (
            "block", "band", "set_id", "root", "n_shingles", "outside", "asks", "answers"))
        fine = np.frombuffer(b"".join(table.column("fine").to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        pairs = []
        edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        for first, end in zip(edges[:-1], edges[1:]):
            there, few = (first + np.flatnonzero(flag[first:end]) for flag in (answers, asks))
            if not len(there):
                continue
            # Members of the largest group only meet others.
            largest = ~outside[there]
            step = max(1, _BLOCK_BYTES // (len(there) * fine.shape[1]))
            for at in range(0, len(few), step):
                x = few[at : at + step, None]
                likely = (root[x] != root[there]) & (largest | (ids[x] < ids[there]))
                likely &= 100 * np.minimum(size[x], size[there]) >= MIN_PERCENT * np.maximum(size[x], size[there])
                a, b = np.nonzero(likely)
                a, b = few[at + a], there[b]
                for part in range(0, len(a), _BLOCK_BYTES // fine.shape[1]):
                    u, v = (rows[part : part + _BLOCK_BYTES // fine.shape[1]] for rows in (a, b))
                    least = np.where(size[u] < SMALL_SET, LEAST_SMALL_ESTIMATE, LEAST_ESTIMATE)
                    near = (fine[u] == fine[v]).mean(1) >= least
                    u, v = u[near], v[near]
                    new = bands[u, (bands[u] == bands[v]).argmax(1)] == band[first]
                    pairs.append(np.stack([ids[u[new]], ids[v[new]]]))
        if pairs:
            found = np.sort(np.concatenate(pairs, 1), 0)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of set ids whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), shared.alias("both"))
            .where(100 * F.col("both") >= MIN_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document its near-duplicate group: ``doc_id, n_shingles, component_id, kept``.

    Words are stretches without white space, with A-Z lower-cased; a document's set holds its distinct five-word
    shingles, or its whole word sequence if that is shorter. Documents whose sets have a Jaccard similarity of at
    least 0.75 are linked; ``component_id`` is the smallest doc_id that links reach. A null, empty or blank text has
    no shingles and stands alone. Repeated rows fall in one group. A row without doc_id belongs to its group, but
    never names it (``component_id`` is null if none of the group has one). Other columns are ignored.

    Equal sets count once, so a large group of copies is one member. Within a band, each member is first compared
    with the member that shares most bands with others; only members whose groups still differ are then compared
    with each other, first by finer signatures and then on the full sets.
    """
    # Rows without doc_id, or with one that others have too, are told apart by their text.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    signed = stored(docs.mapInArrow(_signed, SIGNED), "signatures")
    full = signed.where("n_shingles > 0")
    members = full.select("set_id", F.explode("bands").alias("band")).distinct()
    members = stored(members, "band_members")
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "band")
    degrees = shared.groupBy("set_id").agg(F.sum("size").alias("degree"))
    shared = stored(shared.select("band", "set_id").join(degrees, "set_id"), "shared_bands")

    named = full.groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    named = named.join(shared.select("set_id").distinct(), "set_id", "left_semi")
    texts = docs.join(named, "row_key")
    sets = texts.select("text", F.col("set_id").alias("wanted")).mapInArrow(
        _full_sets, "wanted long, set_id long, shingles array<long>")
    sets = stored(sets.where("wanted = set_id").drop("wanted").dropDuplicates(["set_id"]), "shingle_sets")

    hubs = shared.groupBy("band").agg(F.max(F.struct("degree", "set_id")).alias("hub"))
    pairs = shared.join(hubs.select("band", F.col("hub.set_id").alias("hub")), "band").where("set_id != hub")
    pairs = pairs.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets), "links")
    roots = components(links)

    rooted = shared.select("band", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "set_id"))
    groups = rooted.groupBy("band", "root").agg(F.count("*").alias("size")).groupBy("band").agg(
        F.sum("size").alias("n_members"), F.max(F.struct("size", "root")).alias("largest"))
    groups = groups.select("band", "n_members", (F.col("n_members") - F.col("largest.size")).alias("n_outside"),
                           F.col("largest.root").alias("largest")).where("n_outside > 0")
    apart = rooted.join(groups, "band").withColumn("outside", F.col("root") != F.col("largest")).drop("largest")
    apart = stored(apart, "groups_apart")
    fine = sets.join(apart.select("set_id").distinct(), "set_id", "left_semi").mapInArrow(
        _fine_signatures, "set_id long, n_shingles long, fine binary")
    banded = full.select("set_id", "bands").join(apart.select("set_id").distinct(), "set_id", "left_semi").distinct()
    apart = apart.join(fine, "set_id").join(banded, "set_id")
    near = _in_blocks(apart).repartition("block").sortWithinPartitions("block").mapInArrow(
        _likely_pairs, "a long, b long")
    near = near.join(pairs, ["a", "b"], "left_anti")
    roots = components(links.unionAll(_confirmed(near, sets)))

    grouped = full.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = grouped.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component"))
    grouped = grouped.join(names, "root").select("set_id", "component")
    out = signed.select("doc_id", "n_shingles", "set_id").join(grouped, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of the folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
