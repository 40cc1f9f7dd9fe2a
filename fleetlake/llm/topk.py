"""Exact nearest vectors by inner product, with a bit-sliced index.

Vector components are whole numbers. A block of vectors keeps, for every
component, the leading bits as bitmaps over its rows ("slices"). A query's
products are sums of slices with weights that are powers of two, so the scores
of all rows of a block are added up at once with bitmap arithmetic. Walking
the sum from its most significant slice downward gives the k-th best rounded
score; rows that rounding could have kept below it are scored exactly. Vectors with
very large components are scored with Python's integers instead.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components outside this range could overflow a 64-bit score.
LARGEST = 2**24
#: Doubles hold all whole numbers up to here.
WHOLE = 2.0**53


class BitSlicedBlock:
    """The bit-sliced index of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int = 6):
        self.ids, self.vectors, self.bits = ids, vectors, bits
        low = vectors.min(axis=0)
        self.shift = max(0, int((vectors - low).max()).bit_length() - bits)
        codes = np.zeros((-(-len(ids) // 64) * 64, vectors.shape[1]), np.int64)
        codes[: len(ids)] = (vectors - low) >> self.shift
        self.rows = self._bitmap(np.arange(len(codes)) < len(ids))
        self.slices = [[self._bitmap(codes[:, d] >> b & 1) for b in range(bits)] for d in range(vectors.shape[1])]

    @staticmethod
    def _bitmap(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags.astype(bool), bitorder="little").view(np.uint64)

    def _sum(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of the rounded scores, lowest first, and how far rounding can shift two rows against each other."""
        size = np.abs(query)
        coarse = max(0, int(size.max(initial=0)).bit_length() - self.bits)
        weights = (size + (1 << coarse >> 1)) >> coarse
        planes: dict[int, list[np.ndarray]] = defaultdict(list)
        for d in np.flatnonzero(weights):
            for b, plane in enumerate(self.slices[d]):
                plane = plane if query[d] > 0 else ~plane
                for w in range(int(weights[d]).bit_length()):
                    if weights[d] >> w & 1:
                        planes[b + w].append(plane)
        total, place = [], 0
        while planes:
            column = planes.pop(place, [])
            while len(column) > 2:  # three bitmaps of one weight make one of it and one of the next
                a, b, c = column.pop(), column.pop(), column.pop()
                either = a ^ b
                column.append(either ^ c)
                planes[place + 1].append((a & b) | (either & c))
            if len(column) == 2:
                planes[place + 1].append(column[0] & column[1])
                column = [column[0] ^ column[1]]
            total.append(column[0] if column else np.zeros_like(self.rows))
            place += 1
        span = (1 << self.bits) - 1 << self.shift
        lost = int(size.sum()) * ((1 << self.shift) - 1) + int(np.abs(size - (weights << coarse)).sum()) * span
        return total, -(-lost >> (self.shift + coarse)) + 1

    def best(self, query_id: int | None, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and exact scores of the ``k`` best rows with another id; ties go to the smaller id."""
        total, slack = self._sum(query)
        others = self.rows if query_id is None else self.rows & ~self._bitmap(np.pad(self.ids == query_id, (0, len(self.rows) * 64 - len(self.ids))))
        sure, open_, bound = np.zeros_like(others), others, 0
        for place in range(len(total) - 1, -1, -1):
            with_bit = open_ & total[place]
            if int(np.bitwise_count(sure | with_bit).sum()) >= k:
                open_, bound = with_bit, bound | 1 << place
            else:
                sure, open_ = sure | with_bit, open_ & ~total[place]
        # All rows whose rounded score is at least the k-th best less the slack.
        bound = max(0, bound - slack)
        above, equal = np.zeros_like(others), others
        for place in range(len(total) - 1, -1, -1):
            if bound >> place & 1:
                equal = equal & total[place]
            else:
                above, equal = above | (equal & total[place]), equal & ~total[place]
        rows = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        scores = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


def whole_numbers(vector: Column, scale: int) -> tuple[Column, Column]:
    """floor(scale * x) of every component, in two arrays; null for vectors that are null, empty or hold null or non-finite components.

    The first array has 0 in the place of components beyond 2**53. The second
    is null unless a component is outside the range of the index; it has the
    unscaled components beyond 2**53 and otherwise 0.
    """

    def all_below(limit: float) -> Column:
        return F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < limit, F.lit(False)))

    def beyond(x: Column) -> Column:
        return F.abs(x.cast("double")) * scale >= WHOLE

    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))) & (F.size(vector) > 0)
    small = F.transform(vector, lambda x: F.when(beyond(x), F.lit(0).cast("long")).otherwise(F.floor(x.cast("double") * scale).cast("long")))
    large = F.transform(vector, lambda x: F.when(beyond(x), x.cast("double")).otherwise(F.lit(0.0)))
    return F.when(finite, small), F.when(finite & ~all_below(LARGEST), large)


def _matrix(column: pa.Array, row: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors of a block; Python's integers if they are outside the range of the index."""
    members = column[row].values
    ids, vectors, large = (members.field(n) for n in ("id", "vector", "large"))
    numbers = vectors.flatten().to_numpy()
    if large.null_count < len(large):
        numbers = numbers.astype(object) + np.array([floor(Fraction(x) * scale) if x else 0 for x in large.flatten().to_pylist()], object)
    return ids.to_numpy(zero_copy_only=False), numbers.reshape(len(ids), -1)


class ExactBlock:
    """A block of vectors of any size, each scored with Python's integers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(object)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """As for the index."""
        rows, scores = np.flatnonzero(self.ids != query_id), self.vectors @ query.astype(object)
        rows = np.array(sorted(rows, key=lambda r: (-scores[r], self.ids[r]))[:k], np.int64)
        return rows, scores[rows]


def _beyond(score: int, scale: int) -> bytes:
    """Orders scores that don't fit 64 bits among each other and around those that do, for which it is one byte."""
    if -(2**63) <= score < 2**63:
        return b"\1"
    size = (2 * (1024 + scale.bit_length()) + 64) // 8 + 1
    return b"\2" + score.to_bytes(size, "big") if score > 0 else b"\0" + (score + 2 ** (8 * size)).to_bytes(size, "big")


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 32_768,
    block_queries: int = 1024,
) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries``: query_id, rank, ``key``, score (long).

    The score is the inner product of the vectors after floor(scale * x); ties
    go to the smaller key. A row with the query's own key is no candidate.
    A score outside the range of a long is null, but ranked by its value. Rows
    that are null, empty, or hold null, NaN or infinite components take no part,
    nor do rows without a key; vectors of another length are no candidates. Repeated rows of ``vectors``
    count each; repeated queries are one.
    Blocks of rows meet blocks of queries, so a task holds one of each.
    """

    def whole(df: DataFrame) -> DataFrame:
        small, large = whole_numbers(F.col(vector), scale)
        return df.select(F.col(key).alias("id"), small.alias("vector"), large.alias("large")).filter("id is not null and vector is not null")

    def packed(whole: DataFrame, block: str, rows: int) -> tuple[DataFrame, int]:
        blocks = max(1, -(-whole.count() // rows))
        spread = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
        members = F.collect_list(F.struct("id", "vector", "large")).alias(f"{block}_members")
        return whole.groupBy(F.size("vector").alias("width"), spread.alias(block), F.col("large").isNull()).agg(members), blocks

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, rows), (query_ids, wanted) = (_matrix(batch.column(c), row, scale) for c in ("block_members", "part_members"))
                index, found = (ExactBlock if object in (rows.dtype, wanted.dtype) else BitSlicedBlock)(ids, rows), []
                for query_id, query in zip(query_ids, wanted):
                    best, scores = index.best(query_id, query, k)
                    name = zlib.crc32(query.tobytes() if query.dtype != object else repr(query.tolist()).encode())
                    beyond = [_beyond(int(score), scale) for score in scores]
                    fitting = [int(score) if len(b) == 1 else None for score, b in zip(scores, beyond)]
                    found += zip([query_id] * len(best), [name] * len(best), ids[best], fitting, beyond)
                columns = list(zip(*found)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "query", "id", "score", "beyond"])

    rows, blocks = packed(whole(vectors), "block", block_rows)
    parts, _ = packed(whole(queries).distinct(), "part", block_queries)
    pairs = rows.join(parts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), ["width", "block"])
    found = pairs.select("block_members", "part_members").mapInArrow(search, "query_id long, query long, id long, score long, beyond binary")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("beyond"), F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
