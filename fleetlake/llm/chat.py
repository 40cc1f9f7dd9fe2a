"""Recover who speaks in chat transcripts and render the turns in one form.

Speaker markers in transcripts are missing, misspelt or follow different
conventions. A hidden Markov model has the true roles as its states. A known
marker settles the role of its turn; the roles of the others show in features
of their lines and in who speaks before and after. How much each of these says
is learnt from the turns that have a marker. The Viterbi path gives the most
likely roles of all turns of a conversation together.

Long conversations are cut into stretches. Each is reduced to the scores of its
best paths from every role before it to every role at its end; from these
tables follow the roles at the borders, and then all stretches are decoded on
their own with the same result as the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names by which transcripts call the speakers.
MARKERS = {
    "system": 0, "developer": 0, "instruction": 0,
    "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1, "prompter": 1,
    "assistant": 2, "ai": 2, "bot": 2, "gpt": 2, "model": 2, "answer": 2, "a": 2, "agent": 2,
}
#: A speaker's name in front of the text.
LEAD = r"^[\s#*<|\[]*([A-Za-z]+)[\s*>|\]]*:\s*"
#: Features of a text's lines, and how often a turn of each role has them before anything is learnt.
FEATURES = [
    (r"\?\s*$", (0.05, 0.50, 0.15)),  # ends with a question
    (r"\?", (0.10, 0.60, 0.30)),
    (r"(?i)^(what|who|where|when|why|how|which|can|could|do|does|is|are|please)\b", (0.05, 0.50, 0.10)),
    (r"(?i)\b(you are|you must|your task|always|never)\b", (0.70, 0.10, 0.10)),
    (r"(?i)\b(thanks|thank you|my|help me)\b", (0.05, 0.30, 0.10)),
    (r"(?m)^\s*([-*•]|\d+[.)]|```)", (0.20, 0.10, 0.40)),  # a list or a block of code
    (r"\S\s*\n\s*\S", (0.40, 0.20, 0.50)),  # several lines
    (r"(?s)^.{300}", (0.30, 0.20, 0.50)),
]


def _log(chances: object) -> np.ndarray:
    """Logarithms in whole multiples of 2**-32: their sums are exact, whatever the order."""
    return np.round(np.log(chances) * 2**32) / 2**32


#: Who speaks first, and who (column) after whom (row), before anything is learnt.
FIRST = (0.3, 0.6, 0.1)
AFTER = ((0.05, 0.85, 0.10), (0.01, 0.09, 0.90), (0.01, 0.90, 0.09))
#: How many turns the chances above are worth against the ones that are counted.
TRUST = 20
#: Against a role that the marker excludes; more than all else can say for it.
EXCLUDED = -1000.0
#: What comes before the first turn, in the place of a role.
NOTHING = 3
#: Turn numbers that are decoded together.
STRETCH = 512


class Chances(NamedTuple):
    """Logarithms of the chances that the model works with."""

    start: np.ndarray
    #: From the role in the row to the role in the column.
    step: np.ndarray
    #: For every set of features, as the bits of a number, how likely it is under each role.
    signs: np.ndarray

    @classmethod
    def learnt(cls, first: Mapping[int, int], after: Mapping[tuple[int, int], int], signs: Mapping[tuple[int, int], int]) -> Chances:
        """From counts of marked turns: roles that begin, pairs of neighbours, and (role, features)."""

        def mixed(counts: object, before: object, total: object) -> np.ndarray:
            return (np.array(counts) + TRUST * np.array(before)) / (np.array(total) + TRUST)

        begun = [first.get(r, 0) for r in range(3)]
        pairs = np.array([[after.get((r, s), 0) for s in range(3)] for r in range(3)])
        has = np.arange(1 << len(FEATURES))[:, None] >> np.arange(len(FEATURES)) & 1
        likely = []
        for role in range(3):
            seen = np.array([signs.get((role, s), 0) for s in range(len(has))])
            chance = mixed(seen @ has, [before[role] for _, before in FEATURES], seen.sum())
            likely.append(np.where(has, np.log(chance), np.log(1 - chance)).sum(axis=1))
        return cls(_log(mixed(begun, FIRST, sum(begun))), _log(mixed(pairs, AFTER, pairs.sum(axis=1)[:, None])), _log(np.exp(np.array(likely).T)))

    def evidence(self, turns: list[dict]) -> np.ndarray:
        """Log-likelihood of each turn under each role."""
        seen = self.signs[[t["signs"] for t in turns]]
        for row, turn in zip(seen, turns):
            if turn["named"] is not None:
                row[:] = np.where(np.arange(3) == turn["named"], 0, EXCLUDED)
        return seen


def best_paths(evidence: np.ndarray, chances: Chances) -> tuple[np.ndarray, np.ndarray]:
    """Scores and roles of the best paths through consecutive turns.

    Both are given for every role before the turns (or ``NOTHING``) and every
    role of the last turn; the roles have the turns as their first dimension.
    Of equal paths, the one with the smaller role where they last differ counts.
    """
    best, back = np.vstack([chances.step, chances.start]) + evidence[0], []
    for seen in evidence[1:]:
        ways = best[:, :, None] + chances.step
        back.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + seen
    path = [np.tile(np.arange(3), (4, 1))]
    for before in reversed(back):
        path.append(np.take_along_axis(before, path[-1], axis=1))
    return best, np.array(path[::-1])


def summary(evidence: np.ndarray, chances: Chances) -> np.ndarray:
    """What the other stretches need to know of one: the scores of its best paths, and which of two equal ones counts."""
    scores, paths = best_paths(evidence, chances)
    rank = np.empty((4, 3))
    for last in range(3):
        rank[np.lexsort([np.arange(4), *paths[:, :, last]]), last] = np.arange(4)
    return np.stack([scores, rank])


def borders(summaries: list[np.ndarray]) -> list[tuple[int, int]]:
    """The role before each stretch of a conversation and the role at its end."""
    best, back = np.array([-np.inf, -np.inf, -np.inf, 0]), []
    for scores, rank in summaries:
        ways = best[:, None] + scores
        back.append(np.where(ways == ways.max(axis=0), rank, np.inf).argmin(axis=0))
        best = np.append(ways.max(axis=0) - ways.max(), -np.inf)
    last, found = int(best.argmax()), []
    for before in reversed(back):
        found.append((int(before[last]), last))
        last = found[-1][0]
    return found[::-1]


def _summarise(chances: Chances):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [summary(chances.evidence(turns), chances).ravel() for turns in batch.column("turns").to_pylist()]
            columns = [batch.column("conversation"), batch.column("stretch"), pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conversation", "stretch", "summary"])

    return run


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            stretches = batch.column("stretches")[row].values
            found = borders([np.reshape(s, (2, 4, 3)) for s in stretches.field("summary").to_pylist()])
            whose = batch.column("conversation").take(pa.array([row] * len(found)))
            before, last = (pa.array(roles, pa.int32()) for roles in zip(*found))
            yield pa.RecordBatch.from_arrays([whose, stretches.field("stretch"), before, last], ["conversation", "stretch", "before", "last"])


def _decode(chances: Chances):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, turns, before, last in zip(*(batch.column(c).to_pylist() for c in ("id", "turns", "before", "last"))):
                scores, paths = best_paths(chances.evidence(turns), chances)
                if last is None:  # the whole conversation
                    before, last = NOTHING, scores[NOTHING].argmax()
                rows += [(conversation, t["turn"], ROLES[r], t["text"]) for t, r in zip(turns, paths[:, before, last])]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (batch.schema.field("id").type, pa.int64(), pa.string(), pa.string()))],
                ["id", "turn", "role", "text"],
            )

    return run


def described(turns: DataFrame) -> DataFrame:
    """Rows (id, turn, marker, text) with the role that their marker names, and the features of their text as bits.

    A marker in front of the text counts if there is no other; it is cut off in any case.
    """
    roles = F.create_map(*[F.lit(x) for marker, role in MARKERS.items() for x in (marker, role)])
    lead = F.try_element_at(roles, F.lower(F.regexp_extract(F.col("text"), LEAD, 1)))
    marker = F.try_element_at(roles, F.lower(F.trim(F.col("marker"))))
    text = F.regexp_replace(F.when(lead.isNotNull(), F.regexp_replace("text", LEAD, "")).otherwise(F.col("text")), r"^\s+|\s+$", "")
    turns = turns.select("id", "turn", F.coalesce(marker, lead).alias("named"), F.coalesce(text, F.lit("")).alias("text"))
    bits = [F.regexp_like("text", F.lit(pattern)).cast("int") * (1 << i) for i, (pattern, _) in enumerate(FEATURES)]
    return turns.withColumn("signs", sum(bits[1:], bits[0]))


def learn(turns: DataFrame) -> Chances:
    """The chances that the marked turns show; only a few hundred counts leave the tasks."""
    marked = turns.filter("named is not null")
    signs = {(r["named"], r["signs"]): r["count"] for r in marked.groupBy("named", "signs").count().collect()}
    first = turns.filter("turn is not null").groupBy("id").agg(F.min_by("named", "turn").alias("named")).groupBy("named").count()
    # Every turn stands at the end of one border between turns and at the beginning of the next.
    sides = marked.filter("turn is not null").select("id", "named", F.inline(F.array(*[F.struct((F.col("turn") + i).alias("border"), F.lit(i).alias("side")) for i in (0, 1)])))
    borders = sides.groupBy("id", "border").agg(*[F.max(F.when(F.col("side") == i, F.col("named"))).alias(c) for i, c in ((1, "before"), (0, "after"))])
    after = {(r["before"], r["after"]): r["count"] for r in borders.groupBy("before", "after").count().collect()}
    return Chances.learnt({r["named"]: r["count"] for r in first.collect()}, after, signs)


def format_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", marker: str = "role", text: str = "text") -> DataFrame:
    """``key``, ``turn``, ``role`` (system, user or assistant), ``text`` and ``rendered`` of every turn.

    A turn whose marker is known has the role that it names. The other roles
    are the most likely ones of the whole conversation. The work is done
    in stretches of 512 turn numbers, so a conversation of any length is spread
    over tasks. Null markers and texts are allowed: the neighbours then decide
    the role, and the text is empty. Repeated rows are one turn; different
    turns with one number follow each other by text. Turns without a number
    have no place among the others and are decoded apart from them.
    """
    rows = turns.select(F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"), F.col(marker).alias("marker"), F.col(text).alias("text")).distinct()
    kind = rows.schema["id"].dataType.simpleString()
    rows = described(rows)
    chances = learn(rows)
    # A struct is never null, so turns without a conversation stay together too.
    conversation = F.struct("id", F.col("turn").isNull().alias("apart")).alias("conversation")
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(0)).alias("stretch")
    stretches = rows.groupBy(conversation, stretch).agg(F.array_sort(F.collect_list(F.struct("turn", "text", "named", "signs"))).alias("turns"))
    whose = f"conversation struct<id: {kind}, apart: boolean>, stretch long"
    # Only conversations of several stretches need to be connected.
    long = (
        stretches.mapInArrow(_summarise(chances), f"{whose}, summary array<double>")
        .groupBy("conversation")
        .agg(F.array_sort(F.collect_list(F.struct("stretch", "summary"))).alias("stretches"))
        .filter(F.size("stretches") > 1)
        .mapInArrow(_connect, f"{whose}, before int, last int")
    )
    placed = stretches.join(long, ["conversation", "stretch"], "left").select("conversation.id", "turns", "before", "last")
    decoded = placed.mapInArrow(_decode(chances), f"id {kind}, turn long, role string, text string")
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return decoded.select(F.col("id").alias(key), "turn", "role", "text", rendered.alias("rendered"))
