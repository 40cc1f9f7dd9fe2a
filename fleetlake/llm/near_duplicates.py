"""Join documents whose word shingles overlap: a Jaccard join over groups of similar documents.

Documents with equal shingle sets are one set from the start. Min-hashes bring
similar sets together into groups (two sets with a similarity of 0.75 miss each
other with a chance below one in a million; for closer ones it is less still).
Groups are stored in blocks of bounded size, each with the union of its
shingles. A set that shares too few shingles with a block's union cannot be
similar to any member, so the block stays closed; in the others the overlaps
are counted exactly. Only links that join two components are written down,
never all pairs of a group. In groups of many blocks, sets that have too many
shingles to themselves are not compared further: texts that only share a long
opening cost no pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried
from fleetlake.llm.word_hashes import mix, run_hashes, word_hashes
from fleetlake.operators.density import connected_components
from fleetlake.session import materialize

BANDS, ROWS = 56, 5
#: Sets and shingles of one block.
BLOCK_SETS, BLOCK_SHINGLES = 512, 400_000
_HASHES = np.random.default_rng(131).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``width`` words; of the whole text if it has fewer."""
    for words in word_hashes(texts, fold_case=True):
        yield np.unique(run_hashes(words, min(width, len(words)))) if len(words) else words


def _name(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For every set, BANDS keys; similar sets share some."""
    lengths = np.array([len(s) for s in sets])
    shingles, starts = np.concatenate(sets), np.cumsum(lengths) - lengths
    least = np.empty((len(sets), len(_HASHES)), np.uint64)
    for i, factor in enumerate(_HASHES):
        least[:, i] = np.minimum.reduceat(shingles * factor, starts)
    least = mix(least).reshape(len(sets), BANDS, ROWS)
    return mix((least * _HASHES[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sign(width: int):
    """(id, text) to (id, name of the shingle set, its size, band keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            bands: list[np.ndarray | None] = [None] * len(sets)
            some: list[int] = []
            for i, shingles in enumerate(sets):
                if len(shingles):
                    some.append(i)
                if some and (i == len(sets) - 1 or sum(len(sets[j]) for j in some[-64:]) > 100_000 or len(some) == 64):
                    for j, keys in zip(some, _band_keys([sets[j] for j in some])):
                        bands[j] = keys
                    some = []
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "set", "size", "bands"],
            )

    return run


def _members(width: int):
    """Documents of known sets to their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = list(shingle_sets(batch.column("text").to_pylist(), width))
            right = np.array([len(s) > 0 and _name(s) == name for s, name in zip(shingles, batch.column("set").to_pylist())], bool)
            table = batch.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in shingles], pa.binary()))
            yield table.filter(pa.array(right))

    return run


def links(queries: list[np.ndarray], members: list[np.ndarray], percent: int, joined: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (query, member) with ``percent`` similarity or more that join two components.

    ``joined`` numbers the components of the queries and then the members; it is
    kept up to date.
    """
    shingles, lengths = np.concatenate(members), np.array([len(m) for m in members])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(members)), lengths)[order]
    for q, query in enumerate(queries):
        first, last = np.searchsorted(shingles, query, "left"), np.searchsorted(shingles, query, "right")
        in_union = last > first
        if 100 * np.count_nonzero(in_union) < percent * len(query):
            continue  # even a member with all of these shingles would not be similar
        first, count = first[in_union], (last - first)[in_union]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        shared = np.bincount(owner[at], minlength=len(members))
        similar = np.flatnonzero(100 * shared >= percent * (len(query) + lengths - shared))
        for component in np.unique(joined[len(queries) + similar]):
            if component != joined[q]:
                yield q, int(similar[joined[len(queries) + similar] == component][0])
                joined[joined == component] = joined[q]


def _open(percent: int):
    """Pairs of blocks to links between sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, sets = [], []
                for side in ("queries", "members"):
                    block = batch.column(side)[row].values
                    names.append(block.field("set").to_numpy())
                    sets.append([np.frombuffer(b, np.uint64) for b in block.field("shingles").to_pylist()])
                joined = np.unique(np.concatenate(names), return_inverse=True)[1]
                found = [(names[0][q], names[1][m]) for q, m in links(*sets, percent, joined)]
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["src", "dst"])

    return run


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks to their unions: every shingle once, with one of its sets and the number of its sets."""
    for batch in batches:
        for group, members in zip(batch.column("group"), batch.column("members")):
            sets = [np.frombuffer(b, np.uint64) for b in members.values.field("shingles").to_pylist()]
            shingles, first, count = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            owner = np.repeat(members.values.field("set").to_numpy(), [len(s) for s in sets])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(group, len(shingles)), pa.array(shingles.view(np.int64)), pa.array(owner), pa.array(count)], ["group", "shingle", "set", "n"]
            )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` (the smallest key reachable by links) of every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    ``percent`` or more. Null texts and texts without words have no shingles
    and are linked with nothing; so are documents with a null key. Repeated
    rows are returned each, with the same component.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(_sign(width), f"id {kind}, set long, size long, bands array<long>"), "shingle-signatures")
    keyed = signed.filter("set is not null and id is not null")
    sets = keyed.groupBy("set").agg(F.min("id").alias("id"), F.min("size").alias("size"))

    # Groups: everything that shares a band with its first set, directly or through others.
    banded = keyed.select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("hub"), F.max("set").alias("other")).filter("hub != other").select("band", "hub")
    # A set has at most one hub for each band. It is tied to the smallest, and that one to the others.
    hubs = banded.join(shared, "band").filter("set != hub").groupBy("set").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
    ties = F.transform("hubs", lambda hub, i: F.struct(F.when(i == 0, F.col("set")).otherwise(hub).alias("src"), F.col("hubs")[0].alias("dst")))
    near = materialize(hubs.select(F.explode(ties).alias("tie")).select("tie.*").distinct(), "similar-sets")
    nodes = near.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(nodes, near).withColumnsRenamed({"id": "set", "comp": "group"})

    # Blocks: each group in parts of bounded size.
    placed = groups.join(sets, "set")
    parts = placed.groupBy("group").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = placed.join(parts, "group").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    members = (
        texts.join(placed.select("id", "set", "group", "block", "blocks"), "id")
        .select("text", "set", "group", "block", "blocks")
        .mapInArrow(_members(width), "set long, group long, block int, blocks int, shingles binary")
    )
    members = materialize(members, "group-members")
    member = F.struct("set", "shingles")
    blocks = members.groupBy("group", "block").agg(F.first("blocks").alias("blocks"), F.collect_list(member).alias("members"))

    def opened(queries: DataFrame) -> DataFrame:
        pairs = queries.join(blocks.select("group", "block", "members"), ["group", "block"]).select("queries", "members")
        return pairs.mapInArrow(_open(percent), "src long, dst long")

    # First every block against itself and the group's first block: that joins most of a group.
    own = blocks.select("group", F.explode(F.array_distinct(F.array("block", F.lit(0)))).alias("block"), F.col("members").alias("queries"))
    found = materialize(opened(own), "similar-links")
    if not parts.filter("blocks > 1").isEmpty():
        # Then what is still apart from the bulk of its group, against all of the group's blocks.
        joined = connected_components(members.select(F.col("set").alias("id")).distinct(), found).withColumnRenamed("id", "set")
        large = members.filter("blocks > 1").join(joined, "set")
        count = large.groupBy("group", "comp").count()
        bulk = count.groupBy("group").agg(F.max_by("comp", F.struct("count", "comp")).alias("bulk"))
        # A set that is similar to another shares most of its shingles; one with too many of its own is settled.
        unions = blocks.filter("blocks > 1").select("group", "members").mapInArrow(_owned, "group long, shingle long, set long, n long")
        owned = unions.groupBy("group", "shingle").agg(F.sum("n").alias("n"), F.min("set").alias("set")).filter("n = 1").groupBy("set").agg(F.count(F.lit(1)).alias("own"))
        settled = owned.join(sets, "set").filter(100 * (F.col("size") - F.col("own")) < percent * F.col("size")).select("set")
        apart = large.join(bulk, "group").filter("comp != bulk").join(settled, "set", "left_anti").groupBy("group", "block").agg(F.first("blocks").alias("blocks"), F.collect_list(member).alias("queries"))
        rest = apart.select("group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "queries")
        found = materialize(found.unionByName(opened(rest)), "similar-links")

    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = connected_components(linked, found).withColumnRenamed("id", "set")
    labelled = components.join(sets, "set").select("set", "comp", "id")
    smallest = labelled.groupBy("comp").agg(F.min("id").alias("component"))
    final = sets.join(labelled.join(smallest, "comp").select("set", "component"), "set", "left").select("set", F.coalesce("component", "id").alias("component"))
    return signed.join(final, "set", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest key.

    Documents that are linked with nothing stay, those without a key too. Rows
    that repeat a key and its text are one document; different texts with one
    key are different documents.
    """
    carried = Carried(docs)
    own_key, own_text = F.col(carried[key]), F.col(carried[text])
    frame = carried.frame.withColumn("own", F.when(own_key.isNotNull(), F.struct(own_key.alias("key"), F.xxhash64(own_text).alias("print"))))
    judged = near_duplicates(frame, "own", carried[text], **options)
    first = judged.filter(F.col("component") == F.col("own")).select("own").distinct()
    kept = frame.join(first, "own", "left_semi").dropDuplicates(["own"])
    return carried.restore(kept.unionByName(frame.filter("own is null")))
