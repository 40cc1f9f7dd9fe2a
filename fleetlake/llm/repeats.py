"""Remove passages that occurred before: every run of 20 words that an earlier document, or the same one, has already.

Each window of 20 words has an anchor, the five-word run in it with the
smallest hash; equal windows have equal anchors. Windows next to each other
mostly share theirs and form one passage. Anchors that occur once are ruled
out by a filter of fixed size. Copies of a passage are settled by their first
occurrence. Passages that share an anchor but are alike only in part are
gathered by anchor into shards, so that equal windows meet, and searched with
an FM-index over the shard: every window is matched backward, and the index
tells where it occurs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.fm_index import FMIndex
from fleetlake.llm.frames import Carried
from fleetlake.llm.word_hashes import mix, run_hashes, word_ends, word_hashes
from fleetlake.session import materialize

#: Words of a window, and of its anchor; a window holds 16 runs of that length.
WIDTH, ANCHOR = 20, 5
#: Bits of a filter that is sent to every task.
FILTER_BITS = 1 << 27
#: Words of one shard's index.
SHARD_WORDS = 200_000
#: Anchors with more different passages than this are settled window by window.
BUSY = 20_000


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of every passage of a text, from its word hashes."""
    if len(words) < WIDTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _anchors(run_hashes(words, ANCHOR))


def _anchors(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # The smallest of 2, 4, 8 and 16 runs in a row and where it is, the leftmost of equals.
    least, at, reach = runs, np.arange(len(runs)), 1
    while reach <= WIDTH - ANCHOR:
        right = least[reach:] < least[:-reach]
        at = np.where(right, at[reach:], at[:-reach])
        least = np.minimum(least[reach:], least[:-reach])
        reach *= 2
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return least[first], first, np.diff(np.append(first, len(at)))


def _filter(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with the bits of all values set; Spark builds it in pieces of 32,768 bits."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    pieces = df.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    flags = np.zeros(FILTER_BITS // 8, np.uint8)
    for piece in pieces.toLocalIterator():
        flags[(piece["bucket"] - 1) * 4096 :][:4096] = np.frombuffer(piece["bits"], np.uint8)
    return flags


def _passes(flags: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values & (FILTER_BITS - 1)
    return np.flatnonzero(flags[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)


def _anchor_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(words)[0].view(np.int64) for words in word_hashes(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["anchors"])


def _names(runs: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of the words of each passage: the runs of its first and its last window cover them all."""
    total = count.astype(np.uint64)
    for window in (first, first + count - 1):
        for i in range(0, WIDTH, ANCHOR):
            total = mix(total * np.uint64(3) + runs[window + i])
    return total.view(np.int64)


def _passages(words: np.ndarray, flags: np.ndarray, place: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, name, first window and number of windows of the passages whose anchor passes the filter.

    With ``place``, the hash of the document, the anchor is looked up together with where it is.
    """
    if len(words) < WIDTH:
        return (np.zeros(0, np.int64),) * 4
    runs = run_hashes(words, ANCHOR)
    anchor, first, count = _anchors(runs)
    anchor = anchor.view(np.int64)
    some = _passes(flags, anchor if place is None else anchor ^ first ^ place)
    anchor, first, count = anchor[some], first[some], count[some]
    return anchor, _names(runs, first, count), first, count


def _occurrences(repeated: np.ndarray):
    """Documents to the places of all passages with a repeated anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, found = [], []
            for i, words in enumerate(word_hashes(batch.column("text").to_pylist())):
                found.append(np.stack(_passages(words, repeated)))
                doc.append(np.full(found[-1].shape[1], i))
            whose = pa.array(np.concatenate(doc))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, np.concatenate(found, axis=1)), batch.column("id").take(whose), batch.column("print").take(whose)],
                ["anchor", "passage", "start", "windows", "id", "print"],
            )

    return run


def _texts(needed: np.ndarray):
    """Documents to the words of the passages whose place passes the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, passages = batch.column("text").to_pylist(), [], []
            for text, name, hashes in zip(texts, batch.column("print").to_pylist(), word_hashes(texts)):
                _, passage, first, count = _passages(hashes, needed, name)
                if len(passage):
                    words = text.encode("utf-8", "replace").split()
                    names += passage.tolist()
                    passages += [b" ".join(words[a : a + n + WIDTH - 1]) for a, n in zip(first.tolist(), count.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(passages, pa.binary())], ["passage", "words"])

    return run


def _windows(busy: np.ndarray):
    """Documents to the single windows of passages whose anchor passes the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, starts, found = [], [], []
            for i, words in enumerate(word_hashes(batch.column("text").to_pylist())):
                _, _, first, count = _passages(words, busy)
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                starts.append(at)
                found.append(run_hashes(words, WIDTH)[at].view(np.int64))
                doc.append(np.full(len(at), i))
            whose = pa.array(np.concatenate(doc))
            columns = [pa.array(np.concatenate(found)), pa.array(np.concatenate(starts)), batch.column("id").take(whose), batch.column("print").take(whose)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "start", "id", "print"])

    return run


def earlier_windows(passages: list[bytes]) -> list[int]:
    """For passages in order of their first occurrence: bit i is set if window i occurs in an earlier one."""
    codes: dict[bytes, int] = {}
    rows = [[codes.setdefault(w, len(codes) + 1) for w in p.split()] for p in passages]
    lengths = np.array([len(r) + 1 for r in rows])
    text = np.array([c for r in rows for c in (*r, 0)], np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    starts = np.cumsum(lengths) - lengths
    count = lengths - WIDTH
    window = np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())
    index = FMIndex(text, WIDTH)
    row, low, high = index.repeated(text[window[:, None] + np.arange(WIDTH)])
    marks = [0] * len(rows)
    if len(row):
        ranges, back = np.unique(low, return_index=True)
        holders = owner[index.suffixes]
        edges = np.stack([ranges, high[back]], axis=1).ravel()
        earliest = np.minimum.reduceat(np.append(holders, len(rows)), edges)[::2][np.searchsorted(ranges, low)]
        for w in window[row[earliest < owner[window[row]]]].tolist():
            marks[owner[w]] |= 1 << (w - int(starts[owner[w]]))
    return marks


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.column("shard"):
            members = shard.values
            marks = earlier_windows(members.field("words").to_pylist())
            yield pa.RecordBatch.from_arrays([members.field("passage"), pa.array(marks, pa.int64())], ["passage", "marks"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the words in their marked windows; those without any keep their text as it is."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, marked in zip(batch.column("text").to_pylist(), batch.column("marked")):
            data = (text or "").encode("utf-8", "replace")
            ends = word_ends(data)
            total.append(len(ends))
            if not marked.is_valid:
                removed.append(0)
                kept.append(text)
                continue
            start, marks = (marked.values.field(n).to_numpy() for n in ("start", "marks"))
            passage, window = np.nonzero(marks[:, None] >> np.arange(WIDTH - ANCHOR + 1) & 1)
            window += start[passage]
            change = np.bincount(window, minlength=len(ends) + 1) - np.bincount(window + WIDTH, minlength=len(ends) + 1)
            stay = np.cumsum(change[:-1]) == 0
            removed.append(len(ends) - int(np.count_nonzero(stay)))
            # Every word goes or stays together with the white space before it.
            whole = np.frombuffer(data, np.uint8)[: ends[-1]]
            kept.append(whole[np.repeat(stay, np.diff(ends, prepend=0))].tobytes().decode())
        columns = [*batch.drop_columns(["marked"]).columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [*(n for n in batch.schema.names if n != "marked"), "n_words", "n_removed", "kept"])


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, print, marked): for every document with repeats, the windows that occurred earlier.

    A document comes before those with larger keys; a null key comes first.
    ``marked`` lists ``start`` and ``marks``: bit i stands for the window of 20
    words that begins at word start + i.
    """
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    place = F.struct("id", "print", "start")
    listed = texts.select("text").mapInArrow(_anchor_lists, "anchors array<long>").select(F.explode("anchors").alias("anchor"))
    repeated = _filter(listed.groupBy("anchor").count().filter("count > 1"), "anchor")
    occurrences = materialize(
        texts.mapInArrow(_occurrences(repeated), f"anchor long, passage long, start long, windows long, id {kind}, print long"), "passage-places"
    )
    different = materialize(
        occurrences.groupBy("passage").agg(F.min(place).alias("first"), F.min("anchor").alias("anchor")), "different-passages"
    )
    kinds = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")

    # Passages that share an anchor with others, each once, with its words.
    alike = materialize(different.join(kinds.filter(F.col("kinds") <= BUSY), "anchor"), "alike-passages")
    at = alike.select(F.col("anchor").bitwiseXOR(F.col("first.start")).bitwiseXOR(F.col("first.print")).alias("at"))
    worded = texts.mapInArrow(_texts(_filter(at, "at")), "passage long, words binary").groupBy("passage").agg(F.first("words").alias("words"))
    shards = max(1, alike.count() * (WIDTH + 5) // SHARD_WORDS)
    members = F.array_sort(F.collect_list(F.struct("first", "passage", "words"))).alias("shard")
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("number")
    marks = alike.join(worded, "passage").groupBy(shard).agg(members).select("shard").mapInArrow(_search, "passage long, marks long")

    again = (F.pow(F.lit(2), F.col("windows")) - 1).cast("long")
    found = (
        occurrences.select("passage", "id", "print", "start", "windows")
        .join(different.select("passage", "first").join(marks, "passage", "left"), "passage")
        .select("id", "print", "start", F.when(place == F.col("first"), F.coalesce("marks", F.lit(0))).otherwise(again).alias("marks"))
    )
    # Where very many different passages share an anchor, equal windows are grouped one by one.
    busy = kinds.filter(F.col("kinds") > BUSY)
    if not busy.isEmpty():
        each = materialize(texts.mapInArrow(_windows(_filter(busy, "anchor")), f"window long, start long, id {kind}, print long"), "single-windows")
        firsts = each.groupBy("window").agg(F.min(place).alias("first"))
        late = each.join(firsts, "window").filter(place != F.col("first"))
        found = found.unionByName(late.select("id", "print", "start", F.lit(1).cast("long").alias("marks")))
    return found.filter("marks != 0").groupBy("id", "print").agg(F.collect_list(F.struct("start", "marks")).alias("marked"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without the words that go.

    Every word in a window of 20 words that starts earlier elsewhere goes;
    windows are judged on the input. Words are runs of anything but space and
    the controls 0x09 to 0x0D, and go with the white space before them. Null
    and empty texts have no words and stay as they are. Rows that
    repeat a key and its text are one document and get the same result each.
    """
    carried = Carried(docs)
    frame = carried.frame.withColumnRenamed(carried[text], "text").withColumns({"own_id": F.col(carried[key]), "own_print": F.xxhash64("text")})
    repeats = find_repeats(docs, key, text)
    joined = frame.join(repeats, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_print") == F.col("print")), "left")
    joined = joined.select(*[c for c in frame.columns if not c.startswith("own_")], "marked")
    schema = joined.drop("marked").withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept": F.lit(None).cast("string")}).schema
    cut = joined.mapInArrow(_cut, schema).withColumnRenamed("text", carried[text])
    return carried.restore(cut, n_words=F.col("n_words"), n_removed=F.col("n_removed"), kept=F.col("kept"))
