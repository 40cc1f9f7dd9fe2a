"""Align the tokens of two tokenizers and count how often their ids meet.

A byte-level BPE (A) and a byte-fallback piece model (B) cut the same text at
different places. Tokens that overlap, directly or through others, form a
group; a group ends where both tokenizers end a token. Groups are found by
pointer jumping: every token points to the overlapping token that reaches
farthest to the right, and doubling these steps takes all tokens of a batch to
the last token of their group at once.

Both tokenizers always cut before a space that stands alone. So a text is
aligned word by word, and what was worked out for a word is used again. The
links of every document are stored, counted over all documents, and then rated
by these counts.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.packing import LONE_SPACE, WordEncoder
from fleetlake.session import materialize

#: The counts of so many links at most are sent to every task; those of rarer links are joined.
FREQUENT_LINKS = 1 << 20
#: Words whose alignment a worker remembers.
REMEMBERED_WORDS = 300_000
#: Bytes of text that are aligned at once.
SLICE = 1 << 22
#: Words that are encoded as one text.
TOGETHER = 100
SPACE = "▁"


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each A token and each B token, the B token that ends its group; both tile the same bytes."""
    count = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends) + count
    over_b = np.searchsorted(a_ends, b_ends)
    ends_group = a_ends[over_b] == b_ends
    step = np.concatenate([over_a, np.where(ends_group, np.arange(len(b_ends)) + count, over_b)])
    while True:
        further = step[step]
        if np.array_equal(further, step):
            return step[:count] - count, step[count:] - count
        step = further


def _spans(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``values`` that start at ``at``; its last entry is where the last run ends."""
    return np.diff(_spans(values)[at])


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... anew for every run of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(_spans(sizes)[:-1], sizes)


class Aligner:
    """Alignments of the words seen so far, in numbered rows.

    ``a_path`` holds byte-level BPE ranks, ``b_path`` a piece model. A link is
    the number ``a * pieces + b``.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = WordEncoder(a_path).encode
        self.b = SentencePieceProcessor(model_file=b_path)
        self.pieces = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(self.pieces)]
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.b_size = np.array([len(p) for p in self.piece_bytes])
        with open(a_path, "rb") as ranks:
            self.a_size = np.array([len(base64.b64decode(line.split()[0])) for line in ranks])
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        #: The groups of each word, ``a1,a2|b1;a3|b2``.
        self.texts = pa.array([], pa.string())
        #: Per word: A tokens, B tokens, groups, links, and 1 if the piece model alters it.
        self.sizes = np.zeros((0, 5), np.int64)
        self.links, self.times, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of the texts, and where each text's words start."""
        texts = texts.fill_null("")
        if pc.any(pc.match_substring(texts, "  ")).as_py():
            found = [(first[1:], *rest) if first else rest for first, *rest in (LONE_SPACE.split(f" {t}") if t else [""] for t in texts.to_pylist())]
            split = pa.array(found, pa.list_(pa.string()))
        else:  # a text that begins with a space begins with two once the first word gets its own
            split = pc.split_pattern(texts, " ")
            lead = pc.starts_with(texts, " ")
            if pc.any(lead).as_py() or pc.any(pc.equal(texts, "")).as_py():
                found = [[] if not t else [f" {w[1]}", *w[2:]] if t[0] == " " else w for t, w in zip(texts.to_pylist(), split.to_pylist())]
                split = pa.array(found, pa.list_(pa.string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.rows]
        if len(self.rows) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = distinct
        if new:
            self._add(new)
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))
        return rows[words.indices.to_numpy()], _spans(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))

    def _encode(self, words: list[str]) -> tuple[list[int], list[int], list[bool]]:
        """A ids and B ids of words after a space each, and which words the piece model alters; these have no ids."""
        text = " ".join(words)
        # The piece model puts a space before a text only if there is a text.
        b = self.b.encode(text) or [self.b.piece_to_id(SPACE)]
        if b"".join(map(self.piece_bytes.__getitem__, b)) == f" {text}".encode():
            return self.encode_a(f" {text}"), b, [False] * len(words)
        if len(words) == 1:
            return [], [], [True]
        a, b, altered = zip(*(self._encode([w]) for w in words))
        return [i for ids in a for i in ids], [i for ids in b for i in ids], [x for each in altered for x in each]

    def _add(self, words: list[str]) -> None:
        # Words with spaces at their ends would run into others.
        apart = [w for w in words if not w or w[0] == " " or w[-1] == " "]
        if apart:
            words = [w for w in words if w and w[0] != " " and w[-1] != " "]
        encoded = [self._encode(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)] + [self._encode([w]) for w in apart]
        words += apart
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        a, b = (np.array([i for ids in found for i in ids], np.int64) for found in list(zip(*encoded))[:2])
        altered = np.array([x for found in encoded for x in found[2]])
        word_ends = np.cumsum(np.where(altered, 0, pc.binary_length(pa.array(words)).to_numpy().astype(np.int64) + 1))

        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_last, b_last = last_of_group(a_ends, b_ends)
        lasts = np.flatnonzero(b_last == np.arange(len(b)))
        a_group, b_group = np.searchsorted(lasts, a_last), np.searchsorted(lasts, b_last)
        word_of = np.searchsorted(word_ends, b_ends[lasts])
        groups = np.bincount(word_of, minlength=len(words))
        a_count, b_count = (np.bincount(g, minlength=len(lasts)) for g in (a_group, b_group))
        of_group = pc.binary_join_element_wise(_joined(_names(a), a_count, ","), _joined(_names(b), b_count, ","), "|")
        self.texts = pa.concat_arrays([self.texts, _joined(of_group, groups, ";")])

        # Every id once per group, with the number of its tokens there; then all pairs within each group.
        (a_key, a_times), (b_key, b_times) = (_counted(g * 2**32 + ids) for g, ids in ((a_group, a), (b_group, b)))
        partners = np.bincount(b_key >> 32, minlength=len(lasts))
        repeat = partners[a_key >> 32]
        other = np.repeat(_spans(partners)[a_key >> 32], repeat) + _within(repeat)
        low = 2**32 - 1
        self.links = np.concatenate([self.links, np.repeat(a_key & low, repeat) * self.pieces + (b_key[other] & low)])
        self.times = np.concatenate([self.times, np.repeat(a_times, repeat) * b_times[other]])
        at = _spans(groups)
        per_group = partners * np.bincount(a_key >> 32, minlength=len(lasts))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(_sums(per_group, at))])
        sizes = [_sums(a_count, at), _sums(b_count, at), groups, _sums(a_count * b_count, at), altered]
        self.sizes = np.concatenate([self.sizes, np.stack(sizes, axis=1)])

    def align(self, texts: pa.Array) -> tuple[list[pa.Array], list[str]]:
        """Columns with the sizes, groups and distinct links of every text."""
        rows, at = self.look_up(texts)
        altered = np.flatnonzero(_sums(self.sizes[rows, 4], at))
        if len(altered):  # such texts count as empty
            stays = np.ones(len(rows), bool)
            for text in altered:
                stays[at[text] : at[text + 1]] = False
            rows, at = rows[stays], _spans(_sums(stays, at))
        sizes = [pa.array(_sums(self.sizes[rows, i], at)) for i in range(4)]
        groups = _joined(self.texts.take(pa.array(rows)), np.diff(at), ";")

        count = np.diff(self.starts)[rows]
        place = np.repeat(self.starts[rows], count) + _within(count)
        whose = np.repeat(np.arange(len(texts)), _sums(count, at))
        span = len(self.a_size) * self.pieces
        key, times = _counted(whose * span + self.links[place], self.times[place])
        ends = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * span), pa.int32())
        links = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (key % span, times)]
        return [*sizes, groups, *links], ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]


def _names(ids: np.ndarray) -> pa.Array:
    return pc.cast(pa.array(ids), pa.string())


def _joined(texts: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    """Runs of so many ``texts``, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(_spans(counts), pa.int32()), texts), separator)


def _counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or the sum of its ``times``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], _sums(np.ones(len(keys), np.int64) if times is None else times[order], np.append(first, len(keys)))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut a column so that each part has about a slice of text."""
    part = _spans(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))[:-1] // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    yield from ((i, j) for i, j in zip(cuts, cuts[1:]) if i < j)


def _align(a_path: str, b_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            for start, stop in _slices(batch.column(batch.num_columns - 1)):
                *kept, texts = batch.slice(start, stop - start).columns
                columns, names = aligner.align(texts)
                yield pa.RecordBatch.from_arrays([*kept, *columns], [*batch.schema.names[:-1], *names])

    return run


def _frequent(counts: DataFrame, limit: int) -> tuple[pa.Table, bool]:
    """The most frequent links, ``limit`` at most, and whether these are all."""
    level = F.floor(F.log2("documents") * 8)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # a few hundred at most
    kept = int((np.cumsum([n for _, n in levels]) <= limit).sum())
    least = levels[kept - 1].level if kept else 1 << 30
    return counts.filter(level >= least).select("link", "documents", "best").toArrow(), kept == len(levels)


def _rate(frequent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = frequent.value
        for batch in batches:
            *kept, links, times = batch.columns
            at = _spans(pc.list_value_length(links).to_numpy().astype(np.int64))
            link, times = links.flatten().to_numpy(), times.flatten().to_numpy()
            place = np.searchsorted(known, link).clip(max=len(known) - 1)
            hit = known[place] == link
            sums = [pa.array(_sums(times * hit * weight[place], at)) for weight in (best, documents)]
            rare = pa.StructArray.from_arrays([pa.array(link[~hit]), pa.array(times[~hit])], ["link", "times"])
            rare = pa.ListArray.from_arrays(pa.array(_spans(~hit)[at], pa.int32()), rare)
            yield pa.RecordBatch.from_arrays([*kept, *sums, rare], [*batch.schema.names[:-2], "n_best", "count_sum", "rare"])

    return run


def align(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    keep: list[str],
    text: str = "text",
    groups: Callable[[Column], Column] = lambda groups: groups,
    frequent: int = FREQUENT_LINKS,
) -> tuple[DataFrame, DataFrame]:
    """The aligned documents, and how often each A id is linked with each B id.

    The first table has the columns ``keep`` of the input and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and pairs of tokens in one group,
    * ``groups``: the token ids, ``a1,a2|b1;a3|b2,b3``, or what the function ``groups`` makes of that column, such as a digest,
    * ``n_best``, ``count_sum``: links that are the most frequent ones of their A id, and the sum of all links' counts.

    The second has ``documents``, the number of documents with a link between ``a`` and ``b``; ``best`` marks the highest
    number of an A id. It grows with the vocabularies, not with the documents. The counts of its ``frequent`` largest rows
    are sent to every task.

    Texts that are null or empty, or that the piece model does not give back
    byte by byte, have no tokens: zeros and an empty text. Repeated rows are
    documents of their own.
    """
    kept = [F.col(c).alias(f"in_{i}") for i, c in enumerate(keep)]
    whose = "".join(f"in_{i} {documents.schema[c].dataType.simpleString()}, " for i, c in enumerate(keep))
    sizes = "n_a long, n_b long, n_groups long, n_links long, groups string"
    found = documents.select(*kept, F.col(text).alias("text")).mapInArrow(_align(a_path, b_path), f"{whose}{sizes}, links array<long>, times array<long>")
    stored = materialize(found.withColumn("groups", groups(F.col("groups"))), "aligned-documents")

    pieces = Aligner(a_path, b_path).pieces
    counts = stored.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("documents"))
    counts = materialize(counts.withColumn("a", F.floor(F.col("link") / pieces)).withColumn("b", F.col("link") % pieces), "link-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))  # one row per A id at most
    counts = counts.join(F.broadcast(highest), "a").select("link", "a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))

    table, complete = _frequent(counts, frequent)
    table = table.sort_by("link")
    # A link that no text has comes first, so that the table is never empty.
    columns = [np.concatenate([[first], table[c].to_numpy()]).astype(np.int64) for c, first in (("link", -1), ("documents", 0), ("best", 0))]
    sent = documents.sparkSession.sparkContext.broadcast(columns)
    kind = stored.schema["groups"].dataType.simpleString()
    rated = stored.mapInArrow(_rate(sent), f"{whose}{sizes.removesuffix('string')}{kind}, n_best long, count_sum long, rare array<struct<link: long, times: long>>")
    if not complete:
        rated = materialize(rated.withColumn("row", F.monotonically_increasing_id()), "rated-documents")
        rare = rated.select("row", F.inline("rare")).join(counts, "link").groupBy("row")
        sums = rare.agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more"))
        rated = (
            rated.join(sums, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
        )
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return rated.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(keep)], *names), counts.drop("link")
