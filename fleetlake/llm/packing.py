"""Pack documents into fixed-length token sequences with a controlled mixture of sources.

Every source is a queue of tokens. Sequences are filled quantum by quantum in
deficit round-robin: a queue earns credit in proportion to its target share,
is served one quantum once half a quantum of credit has come together, and
carries what it is owed into the next sequence. So each sequence follows the
target proportions to within a quantum per queue, whatever its place.

The n-th quantum of a queue with share w is thus due at (n + 1/2) / w, and its
place in the token stream is the number of tokens due earlier in all queues.
Tasks compute that from the queues' totals alone: deficits carry over from
task to task without passing anything on, and only the very last sequence is
padded. The smallest of very many sources share one queue, which serves them in
the same way; there the places come from sorting the quanta by their due dates.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

#: The largest sources get queues of their own; all smaller ones take turns in the last queue.
OWN_QUEUES = 255
#: Up to so many (queue, task) totals are sent to every task.
BROADCAST_TOTALS = 1_000_000
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000
#: How byte-level BPE splits text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_SPACE = re.compile("(?<! ) (?! )")


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers, from a byte-level BPE rank file.

    Such a tokenizer always cuts before a space that stands alone, so texts
    are encoded word by word and the ids of words seen before are looked up.
    Text that looks like a special token is ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        first, *rest = LONE_SPACE.split(text) if "  " in text else text.split(" ")
        new = set(rest).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(rest)
        for word in new:
            self.known[word] = array("I", self.encode(f" {word}")).tobytes()
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.known.__getitem__, rest))


def _member(source: str | None) -> str:
    """Names a source within the shared queue."""
    return "null" if source is None else f"={source}"


def _tokenise(path: str, end_id: int, queues: Mapping[str | None, int]):
    """Rows (id, source, text) to token streams: each document's ids and its start in this task's part of the queue.

    In the shared queue, every source (``member``) is counted on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = WordEncoder(path), TaskContext.get().partitionId()
        end, sent = np.array([end_id], "<u4").tobytes(), Counter()
        for batch in batches:
            ids = [encode(t or "") + end for t in batch.column("text").to_pylist()]
            sources = batch.column("source").to_pylist()
            queue = [queues.get(s, OWN_QUEUES) for s in sources]
            member = ["" if s in queues else _member(s) for s in sources]
            before = []
            for *q, x in zip(queue, member, ids):
                before.append(sent[*q])
                sent[*q] += len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(queue, pa.int32()), pa.array(member, pa.string()), pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "queue", "member", "task", "before", "ids"],
            )

    return run


class Schedule:
    """The place of every quantum in the token stream, given each queue's tokens and target share."""

    def __init__(self, tokens: Mapping[int, int], shares: Mapping[int, float], quantum: int):
        self.queues = sorted(tokens)
        self.tokens, self.shares, self.quantum = tokens, shares, quantum

    def _due(self, queue: int, nth: np.ndarray) -> np.ndarray:
        return (nth + 0.5) / self.shares[queue]

    def places(self, queue: int, nth: np.ndarray) -> np.ndarray:
        """Tokens due before the ``nth`` quanta of ``queue``; ties go to the smaller queue number."""
        due, total = self._due(queue, nth), nth * self.quantum
        for other in self.queues:
            if other != queue:
                # Rounding can shift the estimate by one either way: settle the last few with the dates themselves.
                served = np.maximum(np.floor(due * self.shares[other] - 0.5).astype(np.int64) - 1, 0)
                dates = [self._due(other, served + i) for i in range(4)]
                served = served + sum((d <= due if other < queue else d < due).astype(np.int64) for d in dates)
                total = total + np.minimum(served * self.quantum, self.tokens[other])
        return total


def _cut(schedule: Schedule, length: int):
    """Documents in their queues to pieces in their sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, start, ids = (batch.column(c) for c in ("queue", "start", "ids"))
            queue, start = queue.to_numpy(), start.to_numpy()
            size = np.array([len(x) // 4 for x in ids.to_pylist()], np.int64)
            first, last = start // schedule.quantum, (start + size - 1) // schedule.quantum
            # One row for each quantum that a document touches.
            doc = np.repeat(np.arange(len(size)), last - first + 1)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[doc]
            place = np.empty(len(doc), np.int64)
            for q in np.unique(queue):
                own = queue[doc] == q
                different, back = np.unique(nth[own], return_inverse=True)
                place[own] = schedule.places(int(q), different)[back]
            begin = np.maximum(nth * schedule.quantum, start[doc])
            stop = np.minimum((nth + 1) * schedule.quantum, (start + size)[doc])
            place += begin - nth * schedule.quantum
            # A quantum that crosses the end of a sequence gives two or more pieces.
            parts = (place + stop - begin - 1) // length - place // length + 1
            row = np.repeat(np.arange(len(doc)), parts)
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            sequence = place[row] // length + part
            low, high = np.maximum(place[row], sequence * length), np.minimum((place + stop - begin)[row], (sequence + 1) * length)
            doc, at = doc[row], begin[row] + low - place[row] - start[doc[row]]
            # Neighbours in both the document and the sequence are one piece.
            opens = np.ones(len(doc), bool)
            opens[1:] = (doc[1:] != doc[:-1]) | (sequence[1:] != sequence[:-1]) | (low[1:] != high[:-1])
            heads = np.flatnonzero(opens)
            tails = np.append(heads[1:], len(doc)) - 1 if len(doc) else heads
            doc, at, sequence, low, high = doc[heads], at[heads], sequence[heads], low[heads], high[tails]
            texts, count = ids.to_pylist(), high - low
            pieces = [texts[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), at.tolist(), count.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), *map(pa.array, (at, count)), pa.array(pieces, pa.binary()), *map(pa.array, (size[doc], sequence, low - sequence * length))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def _shares(sources: DataFrame, targets: Mapping[str | None, float] | None) -> DataFrame:
    """``sources`` (member, tokens) of the shared queue with their ``share``; those without a target split the smallest one."""
    if not targets:
        return sources.withColumn("share", F.col("tokens").cast("double"))
    given = sources.sparkSession.createDataFrame([(_member(s), float(t)) for s, t in targets.items()], "member string, target double")
    sources = sources.join(given, "member", "left")
    free = sources.filter("target is null").agg(F.sum("tokens")).first()[0] or 1
    return sources.select("member", "tokens", F.coalesce("target", F.col("tokens") * min(targets.values()) / free).alias("share"))


def _take_turns(docs: DataFrame, sources: DataFrame, quantum: int) -> DataFrame:
    """Documents (id, member, start, ids), placed in their sources, to parts placed in the shared queue.

    The id of a part has the document's id, the ids before the part and the document's length.
    """
    # A quantum is listed by the document that holds its first token.
    first, last = F.ceil(F.col("start") / quantum), F.floor((F.col("start") + F.octet_length("ids") / 4 - 1) / quantum)
    quanta = docs.select("member", F.explode(F.when(first <= last, F.sequence(first, last))).alias("nth")).join(sources, "member")
    quanta = quanta.select("member", "nth", ((F.col("nth") + 0.5) / F.col("share")).alias("due"), F.least(F.lit(quantum), F.col("tokens") - F.col("nth") * quantum).alias("size"))
    # Stored once: computed a second time, the ranges could differ.
    ranges = materialize(quanta.repartitionByRange("due", "member").withColumn("range", F.spark_partition_id()), "shared-turns")

    def earlier(window: Window) -> Column:
        return F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = ranges.groupBy("range").agg(F.sum("size").alias("size")).select("range", earlier(Window.orderBy("range")).alias("base"))
    inside = earlier(Window.partitionBy("range").orderBy("due", "member", "nth"))
    places = ranges.withColumn("inside", inside).join(F.broadcast(offsets), "range").select("member", "nth", (F.col("base") + F.col("inside")).alias("place"))

    kind = docs.schema["id"].dataType.simpleString()
    alone = Schedule({0: 0}, {0: 1.0}, quantum)
    parts = docs.select(F.struct("id", "member").alias("id"), F.lit(0).alias("queue"), "start", "ids").mapInArrow(
        _cut(alone, quantum), f"id struct<id: {kind}, member: string>, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    parts = parts.select("id.*", "start", "doc_tokens", F.col("sequence_id").alias("nth"), "offset", "ids").join(places, ["member", "nth"])
    return parts.select(F.struct("id", "start", "doc_tokens").alias("id"), F.lit(OWN_QUEUES).alias("queue"), (F.col("place") + F.col("offset")).alias("start"), "ids")


def pack(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    length: int = 1024,
    quantum: int = 128,
    end_id: int = 0,
    targets: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pieces of all documents: ``key``, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE rank file. A document is its ids
    and then ``end_id``; null and empty texts are ``end_id`` alone. ``start``
    counts the document's ids before the piece and ``offset`` those before it
    in the sequence. ``targets`` gives sources their share of every sequence;
    without it, all sources last until the end. When a queue runs dry, the
    others fill its place, so every token is packed exactly once. Sources
    without a target share the smallest one; a null source is a source. Repeated rows are packed each. An empty table gives an
    empty result.
    """
    if length < 1 or quantum < 1:
        raise ValueError("length and quantum must be positive")
    if targets and min(targets.values()) <= 0:
        raise ValueError("target shares must be positive")
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.col(source).cast("string").alias("source"))
    kind = rows.schema["id"].dataType.simpleString()
    if targets:
        named = sorted(targets, key=lambda s: (-targets[s], str(s)))[:OWN_QUEUES]
    else:
        size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))
        named = [r[0] for r in rows.groupBy("source").agg(size.alias("size")).orderBy(F.desc("size"), "source").limit(OWN_QUEUES).collect()]
    queues = {name: i for i, name in enumerate(named)}
    streams = materialize(
        rows.mapInArrow(_tokenise(tokenizer, end_id, queues), f"id {kind}, queue int, member string, task int, before long, ids binary"), "token-streams"
    )

    totals = streams.groupBy("queue", "member", "task").agg(F.sum(F.floor(F.octet_length("ids") / 4)).alias("tokens"))
    earlier = Window.partitionBy("queue", "member").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = materialize(totals.withColumn("offset", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "queue-totals")
    tokens = {r["queue"]: r["tokens"] for r in totals.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    weights = {queues[s]: targets[s] for s in named} if targets else tokens
    if OWN_QUEUES in tokens:
        shared = F.col("queue") == OWN_QUEUES
        sources = materialize(_shares(totals.filter(shared).groupBy("member").agg(F.sum("tokens").alias("tokens")), targets), "shared-sources")
        weights = weights | {OWN_QUEUES: sources.agg(F.sum("share")).first()[0]}
    schedule = Schedule(tokens, {q: float(weights[q]) for q in tokens}, quantum)

    offsets = totals.select("queue", "member", "task", "offset")
    if totals.count() <= BROADCAST_TOTALS:
        offsets = F.broadcast(offsets)
    placed = streams.join(offsets, ["queue", "member", "task"]).select("id", "queue", "member", (F.col("offset") + F.col("before")).alias("start"), "ids")
    piece = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    if OWN_QUEUES not in tokens:
        pieces = placed.drop("member").mapInArrow(_cut(schedule, length), f"id {kind}, {piece}")
    else:
        pieces = placed.filter(~shared).drop("member").mapInArrow(_cut(schedule, length), f"id {kind}, {piece}")
        parts = _take_turns(placed.filter(shared).drop("queue"), sources, quantum)
        parts = parts.mapInArrow(_cut(schedule, length), f"id struct<id: {kind}, start: bigint, doc_tokens: bigint>, {piece}")
        start = (F.col("id.start") + F.col("start")).alias("start")
        pieces = pieces.unionByName(parts.select("id.id", start, "length", "ids", "id.doc_tokens", "sequence_id", "offset"))
    return pieces.withColumnRenamed("id", key)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole training sequences: ``sequence_id`` and ``ids``, the pieces' ids end to end (the last may be short)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
