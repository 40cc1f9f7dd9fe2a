"""Score text quality with a small convolutional network over bytes, written in numpy.

A document is cut into chunks of 1,024 bytes that overlap by four. Learned
filters look at eight bytes at a time; each filter's strongest response in a
chunk is kept (max-pooling). The mean and the maximum of these responses over
all chunks of the document give one probability. So every byte of the text
counts, and a long clean text is not judged by one odd spot alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried

CHUNK, STRIDE = 1024, 4
EMBEDDING, FILTERS = 8, 16
#: Chunks that go through the network at once (about 20 MB).
AT_ONCE = 512


def chunks_of(text: str | None) -> np.ndarray:
    """All bytes of ``text`` as overlapping chunks, one row each, zeros after the end; empty texts have one of zeros."""
    data = (text or "").encode("utf-8", "replace")
    rows = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(rows * CHUNK + STRIDE, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + STRIDE)[::CHUNK]


class ByteNetwork:
    """Byte embedding, one convolution, max-pooling over chunks and a logistic unit."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "bytes": draw.normal(0, 0.5, (256, EMBEDDING)).astype("f4"),
            "filters": draw.normal(0, 0.2, (2 * STRIDE * EMBEDDING, FILTERS)).astype("f4"),
            "bias": np.zeros(FILTERS, "f4"),
            "out": draw.normal(0, 0.1, 2 * FILTERS).astype("f4"),
            "offset": np.zeros(1, "f4"),
        }
        self.weights["bytes"][0] = 0
        #: The different labels it has learnt from.
        self.learnt: set[float] = set()

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and where it was."""
        w = self.weights
        steps = w["bytes"][chunks].reshape(len(chunks), CHUNK // STRIDE + 1, STRIDE * EMBEDDING)
        left, right = np.split(w["filters"], 2)
        seen = steps[:, :-1] @ left + steps[:, 1:] @ right + w["bias"]
        at = seen.argmax(axis=1)
        return np.maximum(np.take_along_axis(seen, at[:, None], 1)[:, 0], 0), at

    def combine(self, pooled: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each document and its features, from the responses of its ``counts`` chunks."""
        starts = np.cumsum(counts) - counts
        features = np.hstack([np.add.reduceat(pooled, starts) / counts[:, None], np.maximum.reduceat(pooled, starts)])
        return 1 / (1 + np.exp(-np.clip(features @ self.weights["out"] + self.weights["offset"], -30, 30))), features

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        pooled, counts, waiting, held = [], [], [], 0
        for text in texts:
            chunks = chunks_of(text)
            counts.append(len(chunks))
            for i in range(0, len(chunks), AT_ONCE):
                waiting.append(chunks[i : i + AT_ONCE])
                held += len(waiting[-1])
                if held >= AT_ONCE:
                    pooled.append(self.respond(np.concatenate(waiting))[0])
                    waiting, held = [], 0
        if waiting:
            pooled.append(self.respond(np.concatenate(waiting))[0])
        return self.combine(np.concatenate(pooled), np.array(counts))[0]

    def gradients(self, documents: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; only the bytes behind the strongest responses get any."""
        w, counts, chunks = self.weights, np.array([len(d) for d in documents]), np.concatenate(documents)
        pooled, at = self.respond(chunks)
        chance, features = self.combine(pooled, counts)
        error = (chance - labels) / len(labels)
        owner = np.repeat(np.arange(len(counts)), counts)
        mean, most = np.split(w["out"], 2)
        top = (pooled == features[owner, FILTERS:]) & (pooled > 0)
        back = (error[owner, None] * (mean / counts[owner, None] + top * most)) * (pooled > 0)
        window = at[:, :, None] * STRIDE + np.arange(2 * STRIDE)
        codes = chunks[np.arange(len(chunks))[:, None, None], window]
        inputs = w["bytes"][codes].reshape(len(chunks), FILTERS, -1)
        to_bytes = np.zeros_like(w["bytes"])
        np.add.at(to_bytes, codes, (back[:, :, None] * w["filters"].T).reshape(*codes.shape, EMBEDDING))
        to_bytes[0] = 0
        return {
            "bytes": to_bytes,
            "filters": np.einsum("cf,cfi->if", back, inputs),
            "bias": back.sum(0),
            "out": error @ features,
            "offset": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str | None], labels: np.ndarray, passes: int = 10, at_once: int = 32, rate: float = 0.003) -> ByteNetwork:
        """Adam over shuffled groups of documents, 400 at least; the rate falls to zero."""
        self.learnt |= set(np.unique(labels).tolist())
        documents, order = [chunks_of(t) for t in texts], np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        passes = max(passes, -(-400 * at_once // len(texts)))
        steps, step = passes * -(-len(texts) // at_once), 0
        for _ in range(passes):
            shuffled = order.permutation(len(texts))
            for i in range(0, len(texts), at_once):
                some, step = shuffled[i : i + at_once], step + 1
                for name, g in self.gradients([documents[j] for j in some], labels[some]).items():
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.001 * (g * g - second[name])
                    fair = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                    self.weights[name] -= (rate * (1 - step / (steps + 1)) * first[name] / (1 - 0.9**step) / fair).astype("f4")
        return self


def train(
    docs: DataFrame,
    labels: DataFrame,
    usable: Callable[[Column], Column] | None = None,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = 3000,
    sample_bytes: int = 65_536,
) -> ByteNetwork:
    """Fit the network on at most ``sample`` labelled documents of up to ``sample_bytes`` bytes each.

    ``usable`` gives the condition for keys that may be learnt from. The sample is drawn by a
    hash of the key, so it is the same every time. Rows without a label or key
    are not used; without any labelled row the network is untrained.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).filter("label in (0, 1)")
    if usable is not None:
        known = known.filter(usable(F.col("key")))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= sample_bytes)
    # Draw the keys first, so that only the texts of the sample are moved.
    drawn = texts.select("key").join(known, "key").distinct().orderBy(F.xxhash64("key"), "key", "label").limit(sample)
    rows = sorted(texts.join(F.broadcast(drawn), "key").collect(), key=lambda r: (str(r["key"]), r["label"], r["text"] or ""))
    network = ByteNetwork()
    return network.fit([r["text"] for r in rows], np.array([r["label"] for r in rows], "f4")) if rows else network


def score(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text is good.

    Whole texts are read. Null and empty texts get the score of no bytes;
    equal texts get equal scores.
    """
    carried = Carried(docs)
    column = carried[text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = network.score(batch.column(column).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())], [*batch.schema.names, "chance"])

    schema = carried.frame.withColumn("chance", F.lit(0.0)).schema
    return carried.restore(carried.frame.mapInArrow(run, schema), score=F.col("chance"))
