"""Removal of passages that stand more than once in a corpus, byte for byte.

A passage is any string of ``PASSAGE_BYTES`` bytes. Suffixes that share a passage have to meet in one task to be
sorted together, so each passage is dealt out by its anchor: the stretch of ``ANCHOR_BYTES`` bytes inside it with the
smallest hash, which equal passages share. Neighbouring passages mostly have the same anchor and travel as one
context. A context that stands twice as a whole is repeated; only contexts that share an anchor but differ, as at the
edges of copied text, are sorted in an enhanced suffix array, whose maximal repeats give the rest. Where too many share
an anchor for one task, as around a line that stands in much of the corpus, their passages are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.bytetext import RunningHash, text_chunks, whole_groups
from barwise.llm.storage import stored
from barwise.llm.suffix_array import maximal_repeats

PASSAGE_BYTES = 200
ANCHOR_BYTES = 64
# Contexts sorted in one suffix array; those of one anchor always stay together.
SORTED_ROWS = 512
# Sorting takes about 32 KB a context. Of an anchor with more contexts than this, passages are dealt out by their hash.
CROWDED_ROWS = 8192

_POSITION_BITS = 28  # texts of up to 256 MB


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


def contexts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(anchor hash, context hash, text, first, last)``: passages that start at first to last have one anchor."""
    if len(data) < PASSAGE_BYTES:
        return (np.empty(0, np.int64),) * 5
    run = RunningHash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = run.of(at, at + ANCHOR_BYTES)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    anchors = _window_minima((hashes & ~low) | at.astype(np.uint64), PASSAGE_BYTES - ANCHOR_BYTES + 1) & low
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(anchors)]
    anchors = np.where(np.arange(len(anchors)) + PASSAGE_BYTES <= starts[text + 1], anchors.astype(np.int64), -1)
    change = np.flatnonzero(np.diff(anchors, prepend=-2))
    last = np.append(change[1:], len(anchors)) - 1
    real = anchors[change] >= 0
    first, last = change[real], last[real]
    text = text[first]
    return (hashes[anchors[first]].view(np.int64), run.of(first, last + PASSAGE_BYTES).view(np.int64), text,
            first - starts[text], last - starts[text])


CONTEXT = "anchor long, context long, text_key long, n_bytes int, first int, last int"


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for row, data, starts in text_chunks(batch.column("text")):
            anchor, context, text, first, last = contexts(data, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(context), pa.array(keys[row + text]),
                 pa.array(np.diff(starts)[text].astype(np.int32)),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["anchor", "context", "text_key", "n_bytes", "first", "last"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        anchors, crowded, pieces, rows, firsts = [], [], [], [], []
        for i, wanted in enumerate(batch.column("wanted").to_pylist()):
            text = texts[i].as_py()
            for w in wanted:
                anchors.append(w["anchor"])
                crowded.append(w["crowded"])
                pieces.append(text[w["first"] : w["last"] + PASSAGE_BYTES])
                rows.append(i)
                firsts.append(w["first"])
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(crowded, pa.bool_()), pa.array(pieces, pa.binary()),
             batch.column("text_key").take(rows), batch.column("n_bytes").take(rows), pa.array(firsts, pa.int32())],
            ["anchor", "crowded", "piece", "text_key", "n_bytes", "first"])


SPAN = "text_key long, n_bytes int, start int, end int"
_SPAN = pa.schema({"text_key": pa.int64(), "n_bytes": pa.int32(), "start": pa.int32(), "end": pa.int32()})


def _repeats(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(stretch, start, end)`` of the bytes that maximal repeats of the stretches cover."""
    lengths = np.array([len(s) for s in stretches])
    owner = np.repeat(np.arange(len(stretches)), lengths)
    covered = np.zeros(len(owner) + 1, np.int32)
    for length, positions in maximal_repeats(stretches, PASSAGE_BYTES):
        np.add.at(covered, positions, 1)
        np.add.at(covered, positions + length, -1)
    inside = np.cumsum(covered)[:-1] > 0
    edge = np.diff(owner, prepend=-1) > 0
    start = np.flatnonzero(inside & (np.append(False, ~inside[:-1]) | edge))
    end = np.flatnonzero(inside & np.append(~inside[1:] | edge[1:], True)) + 1
    origin = (np.cumsum(lengths) - lengths)[owner[start]]
    return owner[start], start - origin, end - origin


def _passages_of(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(bytes of all pieces, where each piece starts, piece and position of every passage)``."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    starts = np.cumsum(lengths) - lengths
    passages = lengths - PASSAGE_BYTES + 1
    piece = np.repeat(np.arange(len(pieces)), passages)
    return data, starts, piece, np.arange(len(piece)) + (starts - np.cumsum(passages) + passages)[piece]


def _hashed_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage of the contexts by its hash."""
    for whole in batches:
        for first_row in range(0, whole.num_rows, SORTED_ROWS):
            batch = whole.slice(first_row, SORTED_ROWS)
            data, starts, piece, at = _passages_of(batch.column("piece").to_pylist())
            start = (at - starts[piece] + batch.column("first").to_numpy()[piece]).astype(np.int32)
            rows = pa.array(piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(RunningHash(data).of(at, at + PASSAGE_BYTES).view(np.int64)),
                 batch.column("text_key").take(rows), batch.column("n_bytes").take(rows), pa.array(start),
                 pa.array(start + np.int32(PASSAGE_BYTES))], ["passage", "text_key", "n_bytes", "start", "end"])


def _spans_of(table: pa.Table) -> pa.RecordBatch:
    """Repeated stretches of the contexts in ``table``."""
    data, starts, piece, at = _passages_of(table.column("piece").to_pylist())
    # Sort only stretches that hold a passage seen twice here.
    run = RunningHash(data)
    _, which, times = np.unique(run.of(at, at + PASSAGE_BYTES), return_inverse=True, return_counts=True)
    again = times[which] > 1
    piece, at = piece[again], at[again]
    if not len(at):
        return pa.RecordBatch.from_pylist([], _SPAN)
    held, first = np.unique(piece, return_index=True)
    begin, end = at[first], at[np.append(first[1:], len(at)) - 1] + PASSAGE_BYTES

    # Of equal stretches two are sorted, which show all repeats; the others take over what is found in the first.
    _, name, copies = np.unique(run.of(begin, end), return_inverse=True, return_counts=True)
    by_name = np.argsort(name, kind="stable")
    first_copy = np.cumsum(copies) - copies
    nth = np.arange(len(name)) - first_copy[name[by_name]]
    shown = by_name[nth < 2]
    found, start, stop = _repeats([data[a:b].tobytes() for a, b in zip(begin[shown], end[shown])])
    own = nth[nth < 2][found] == 0
    found, start, stop = name[shown[found[own]]], start[own], stop[own]
    span = np.repeat(np.arange(len(found)), copies[found])
    copy = np.arange(len(span)) - np.repeat(np.cumsum(copies[found]) - copies[found], copies[found])
    stretch = by_name[first_copy[found[span]] + copy]

    rows = pa.array(held[stretch])
    offset = (begin - starts[held])[stretch] + table.column("first").take(rows).to_numpy()
    take = lambda column: table.column(column).combine_chunks().take(rows)
    return pa.RecordBatch.from_arrays(
        [take("text_key"), take("n_bytes"), pa.array((start[span] + offset).astype(np.int32)),
         pa.array((stop[span] + offset).astype(np.int32))], schema=_SPAN)


def _sorted_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts come ordered by anchor; whole anchors are gathered until they fill a suffix array."""
    yield from map(_spans_of, whole_groups(batches, "anchor", SORTED_ROWS))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text": text, "text_key": F.xxhash64(text), "n_bytes": F.octet_length(text)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``text_key, n_bytes, spans``: the bytes of each text that lie in a passage found more than once.

    Only texts with such bytes have a row; equal texts share it. ``spans`` may overlap and is in no order.
    """
    texts = _keyed(docs).select("text", "text_key", "n_bytes")
    rows = texts.where(F.col("n_bytes") >= PASSAGE_BYTES).select("text", "text_key").mapInArrow(_contexts, CONTEXT)
    groups = rows.groupBy("anchor").agg(F.count("*").alias("size"), F.min("context").alias("low"),
                                        F.max("context").alias("high")).where("size > 1")
    # Stored apart, so that the join may split an anchor that stands in much of the corpus.
    groups = stored(groups.withColumn("crowded", F.col("size") > CROWDED_ROWS).drop("size"), "anchors")
    met = stored(rows.join(groups, "anchor"), "shared_anchors")

    mixed = met.where("low != high").drop("low", "high")
    counts = mixed.groupBy("anchor", "context").agg(F.count("*").alias("size"), F.min("text_key").alias("shown_by"))
    mixed = stored(mixed.join(counts, ["anchor", "context"]), "differing_contexts")
    wanted = mixed.where("size = 1 or text_key = shown_by").select(
        "text_key", "n_bytes", F.struct("anchor", "crowded", "first", "last").alias("context")).distinct()
    wanted = wanted.groupBy("text_key", "n_bytes").agg(F.collect_list("context").alias("wanted"))
    pieces = stored(texts.join(wanted, ["text_key", "n_bytes"]).mapInArrow(
        _cut_out, "anchor long, crowded boolean, piece binary, text_key long, n_bytes int, first int").distinct(),
        "contexts_apart")
    few = pieces.where("not crowded").drop("crowded")
    spans = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_repeats, SPAN)
    passages = pieces.where("crowded").select("piece", "text_key", "n_bytes", "first").mapInArrow(
        _hashed_passages, f"passage long, {SPAN}")
    again = passages.groupBy("passage").agg(F.count("*").alias("times")).where("times > 1")
    spans = spans.unionAll(passages.join(again, "passage", "left_semi").drop("passage"))

    whole = met.where("low = high").unionByName(mixed.where("size > 1"), allowMissingColumns=True)
    whole = whole.select("text_key", "n_bytes", F.col("first").alias("start"),
                         (F.col("last") + PASSAGE_BYTES).cast("int").alias("end"))
    return whole.unionAll(spans).distinct().groupBy("text_key", "n_bytes").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        texts = batch.column("text").cast(pa.large_binary())
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            text, spans, at, left = text.as_py(), _merged(spans or []), 0, []
            for start, end in spans:
                left.append(text[at:start])
                at = end
            kept.append(b"".join(left) + text[at:])
            removed.append([{"start": a, "end": b} for a, b in spans])
        kept = pa.array(kept, pa.binary())
        names = [n for n in batch.schema.names if n not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), kept, pa.array(removed, _REMOVED)], [*names, "kept", "removed"])


_REMOVED = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with, for its text, the bytes left of it as ``kept`` and the ``removed`` spans of its UTF-8, in order.

    A byte goes if a string of ``PASSAGE_BYTES`` bytes that holds it also starts anywhere else, in the same document
    or another; all occurrences go. A null text counts as empty. Repeated rows are copies of each other. Other
    columns stay as they are, but for those named text_key, n_bytes, spans, kept or removed, which are dropped.
    """
    docs = _keyed(docs.drop("text_key", "n_bytes", "spans", "kept", "removed"))
    marked = docs.join(repeated_spans(docs), ["text_key", "n_bytes"], "left").drop("text_key", "n_bytes")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema if f.name not in ("text", "spans")]
    return marked.mapInArrow(_without, ", ".join([
        *fields, "kept binary", "removed array<struct<start: int, end: int>>"]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages takes from each document, and a digest of what is left."""
    out = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return out.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
