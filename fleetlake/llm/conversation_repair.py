"""Repair the structure of conversations by the cheapest edits, with an audit trail.

A sound conversation may begin with a system turn, after which user and
assistant take turns, the user first and the assistant last. Turns are kept
(``K``), given the role that fits (``R``), deleted (``D``), or an empty one is inserted
(``I``). The audit is the string of these letters; of equally cheap ones the
first in alphabetical order counts.

Edits are found turn by turn. The best sequences of edits for all states of
the conversation are kept in one tree, where they share their beginnings. Two
of equal cost are compared by their longest common beginning, which is found
with hashes and jumps of 1, 2, 4, ... edits towards the root.

Turns are sorted over all tasks and cut into parts, so a conversation of any
length is spread. The parts of one are first reduced to the costs and order of
their best edits from every state to every other; these tables give the states
at the borders, and then all parts are repaired on their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlake.session import materialize

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: What was said so far: nothing, a system turn only, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state to which a turn of the given initial leads.
KEEPS = {(NOTHING, "s"): SYSTEM} | {(s, "u"): USER for s in (NOTHING, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
NEXT = [USER, USER, ASSISTANT, USER]
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Empty turns that a conversation still needs when it ends in a state.
MISSING = [0, 2, 1, 0]
IN_ORDER = {("s", "u"), ("u", "a"), ("a", "u")}
#: Characters after which a part of a conversation ends.
PART_CHARACTERS = 1 << 24
LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
MODULUS, BASE = 2**61 - 1, 0x1F3D5B79


class EditTree:
    """Sequences of edits as nodes that know the edit before them; node 0 is the empty sequence."""

    def __init__(self):
        self.letter, self.depth, self.hash = [""], [0], [0]
        #: The nodes 1, 2, 4, ... edits nearer to the root.
        self.up: list[list[int]] = [[]]
        #: Pairs of nodes whose sequences have been compared letter by letter.
        self.equal: set[tuple[int, int]] = set()

    def add(self, node: int, letter: str) -> int:
        jumps = [node]
        while len(self.up[jumps[-1]]) >= len(jumps):
            jumps.append(self.up[jumps[-1]][len(jumps) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % MODULUS)
        self.up.append(jumps)
        return len(self.letter) - 1

    def _climb(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def _first_difference(self, a: int, b: int) -> tuple[int, int] | None:
        """Where two sequences of equal length first differ, read from their ends; only as far as needed."""
        walked, found = [], None
        while a != b and (a, b) not in self.equal:
            if self.letter[a] != self.letter[b]:
                found, walked = (a, b), []
            else:
                walked.append((a, b))
            a, b = self.up[a][0], self.up[b][0]
        self.equal.update(walked)
        return found

    def before(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in alphabetical order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._climb(a, depth), self._climb(b, depth)
        if self.hash[x] != self.hash[y]:
            for jump in reversed(range(len(self.up[x]))):
                if jump < len(self.up[x]) and self.hash[self.up[x][jump]] != self.hash[self.up[y][jump]]:
                    x, y = self.up[x][jump], self.up[y][jump]
            # The beginnings before x and y have equal hashes; they could still differ.
            x, y = self._first_difference(self.up[x][0], self.up[y][0]) or (x, y)
        else:
            x, y = self._first_difference(x, y) or (0, 0)
        return self.letter[x] < self.letter[y] if x != y else self.depth[a] < self.depth[b]

    def edits(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


Best = dict[int, tuple[int, int]]


def _offer(tree: EditTree, best: Best, state: int, cost: int, node: int, letter: str) -> None:
    """Take ``node`` and one more edit as the way to ``state`` if it is better than the one known."""
    if state in best and best[state][0] < cost:
        return
    new = tree.add(node, letter)
    if state not in best or cost < best[state][0] or tree.before(new, best[state][1]):
        best[state] = cost, new


def best_edits(turns: list[tuple[str, str | None]], start: int) -> tuple[EditTree, Best]:
    """For every state after ``turns`` (initial, fault), the cost and node of the best edits from ``start`` to it."""
    tree = EditTree()
    best: Best = {start: (0, 0)}
    for initial, fault in turns:
        for state in (NOTHING, SYSTEM, ASSISTANT, USER):  # up to two empty turns before this one
            if state in best:
                cost, node = best[state]
                _offer(tree, best, NEXT[state], cost + INSERT, node, "I")
        after: Best = {}
        for state, (cost, node) in best.items():
            _offer(tree, after, state, cost + DELETE, node, "D")
            if fault not in (BLANK, DUPLICATE):
                cost += CUT_OFF * (fault == TRUNCATED)
                if (state, initial) in KEEPS:
                    _offer(tree, after, KEEPS[state, initial], cost, node, "K")
                _offer(tree, after, NEXT[state], cost + RETYPE, node, "R")
        best = after
    return tree, best


def _ranks(tree: EditTree, best: Best) -> dict[int, int]:
    """The alphabetical order of the ways to all states."""
    return {s: sum(tree.before(other, node) for _, other in best.values() if other != node) for s, (_, node) in best.items()}


def summary(start: int, tree: EditTree, best: Best) -> list[list[int]]:
    """(from, to, cost, rank) of the best edits from ``start`` to all states."""
    ranks = _ranks(tree, best)
    return [[start, state, cost, ranks[state]] for state, (cost, _) in best.items()]


def borders(summaries: list[list[list[int]]]) -> list[tuple[int, int]]:
    """The states before and after every part of a conversation, on its best way through all of them."""
    ways, back = {NOTHING: (0, 0)}, []  # state: cost, rank
    for rows in summaries:
        options: dict[int, list[tuple[int, tuple[int, int], int]]] = {}
        for start, state, cost, rank in rows:
            if start in ways:
                options.setdefault(state, []).append((ways[start][0] + cost, (ways[start][1], rank), start))
        chosen = {state: min(found) for state, found in options.items()}
        order = sorted(rank for _, rank, _ in chosen.values())
        ways = {state: (cost, order.index(rank)) for state, (cost, rank, _) in chosen.items()}
        back.append({state: start for state, (_, _, start) in chosen.items()})
    last = min(ways, key=lambda s: (ways[s][0] + INSERT * MISSING[s], ways[s][1]))
    found = []
    for before in reversed(back):
        found.append((before[last], last))
        last = before[last]
    return found[::-1]


def _digest(role: str, text: str) -> str:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def faults(turns: list[dict], seen: list[str] | None) -> list[tuple[str, str | None]]:
    """The initial and first fault of every turn; ``seen`` are digests of turns in earlier parts."""
    known, found = set(seen or []), []
    for turn in turns:
        role, text = turn["role"], turn["text"]
        fault, digest = None, _digest(role, text)
        if not (last := LAST_VISIBLE.search(text)):
            fault = BLANK
        elif digest in known:
            fault = DUPLICATE
        elif last[1] not in ".!?":
            fault = TRUNCATED
        known.add(digest)
        found.append((role[:1], fault))
    return found


def repair_part(turns: list[dict], checked: list[tuple[str, str | None]], before: int | None, last: int | None, final: bool) -> tuple[str, int, list[dict]]:
    """Edits, their cost and the repaired turns, from one state to another; a whole conversation finds its own last state."""
    tree, best = best_edits(checked, before or NOTHING)
    if last is None:
        ((_, last),) = borders([summary(NOTHING, tree, best)])
    cost, node = best[last]
    edits = tree.edits(node)
    if final:
        edits, cost = edits + "I" * MISSING[last], cost + INSERT * MISSING[last]
    state, rest, repaired = before or NOTHING, iter(zip(turns, checked)), []
    for edit in edits:
        role, text = None, ""
        if edit != "I":
            turn, (initial, _) = next(rest)
            if edit == "D":
                continue
            text = turn["text"]
            if edit == "K":
                state, role = KEEPS[state, initial], turn["role"]
        if role is None:
            state = NEXT[state]
            role = ROLE[state]
        repaired.append({"role": role, "text": text})
    return edits, cost, repaired


def _records(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _cut(schema: pa.Schema, part_turns: int):
    """Sorted turns to parts of conversations. ``alone`` marks a conversation that surely has no other part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, size, alone, parts = TaskContext.get().partitionId(), 0, [], 0, False, []

        def close(alone: bool) -> None:
            nonlocal number, held, size
            parts.append({"id": current, "alone": alone, "task": task, "number": number, "turns": held})
            number, held, size = number + 1, [], 0

        for batch in batches:
            for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if held and key != current:
                    close(alone)
                    alone = True
                elif held and (len(held) >= part_turns or size > PART_CHARACTERS):
                    alone = False
                    close(alone)
                current = key
                held.append({"turn": turn, "role": role, "text": text})
                size += len(text)
            yield _records(parts, schema)
            parts.clear()
        if held:
            close(False)  # it may go on in the next task
            yield _records(parts, schema)

    return run


def _summarise(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = row["turns"]
                checked = faults(turns, row["seen"])
                ways = [way for start in range(4) for way in summary(start, *best_edits(checked, start))]
                ends = {"first_turn": turns[0]["turn"], "last_turn": turns[-1]["turn"], "first": checked[0][0], "last": checked[-1][0]}
                rows.append({"id": row["id"], "task": row["task"], "number": row["number"], "ways": ways} | ends)
            yield _records(rows, schema)

    return run


CONNECTED = pa.schema([("task", pa.int32()), ("number", pa.int32()), ("before", pa.int32()), ("last", pa.int32()), ("final", pa.bool_()), ("out_of_order", pa.int32()), ("same_turn", pa.int32())])


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in batch.column("parts"):
            parts, rows, previous = parts.as_py(), [], None
            for part, (before, last) in zip(parts, borders([p["ways"] for p in parts])):
                wrong = previous is not None and (previous["last"], part["first"]) not in IN_ORDER
                same = previous is not None and part["first_turn"] is not None and previous["last_turn"] == part["first_turn"]
                rows.append({"task": part["task"], "number": part["number"], "before": before, "last": last, "final": part is parts[-1], "out_of_order": int(wrong), "same_turn": int(same)})
                previous = part
            yield _records(rows, CONNECTED)


def _repair(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = row["turns"]
                checked = faults(turns, row["seen"])
                edits, cost, repaired = repair_part(turns, checked, row["before"], row["last"], row["final"] is not False)
                found = [fault for _, fault in checked]
                initials = [initial for initial, _ in checked]
                numbers = {t["turn"] for t in turns} - {None}
                rows.append({
                    "id": row["id"], "task": row["task"], "number": row["number"], "audit": edits, "cost": cost, "repaired": repaired,
                    **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
                    "illegal": sum(pair not in IN_ORDER for pair in zip(initials, initials[1:])) + (row["out_of_order"] or 0),
                    "n_numbers": len(numbers) - (row["same_turn"] or 0), "least": min(numbers, default=None), "greatest": max(numbers, default=None),
                })
            yield _records(rows, schema)

    return run


TURNS = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
COUNTS = ("cost", BLANK, DUPLICATE, TRUNCATED, "illegal", "n_numbers")


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", part_turns: int = 1000) -> DataFrame:
    """The repaired parts of all conversations, in the order of ``task`` and ``number``; up to ``part_turns`` turns are one part.

    * ``audit``: the edits; ``cost``: 3 for a new role, 4 for a deletion, 3 for an insertion, 3 for every truncated turn that stays,
    * ``repaired``: the turns (role, text) after the edits,
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: nothing visible in the text, role and text
      as in an earlier turn, no ``.``, ``!`` or ``?`` at the end. Blank and duplicate turns are always deleted.
    * ``illegal``: neighbouring turns whose roles may not follow each other,
    * ``n_numbers``, ``least``, ``greatest``: different turn numbers, the smallest and the largest one.

    Turns are taken by number (null first), then role and text. Null roles and texts count as one space, and a role
    other than system, user and assistant, told by its initial, fits nowhere. Rows without a conversation are one together.
    """
    kind = turns.schema[key].dataType
    place = [("id", to_arrow_type(kind)), ("task", pa.int32()), ("number", pa.int32())]
    whose = f"id {kind.simpleString()}, task int, number int"
    pieces = "turns array<struct<turn: long, role: string, text: string>>"

    rows = turns.select(F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    order = ["id", "turn", "role", "text"]
    cut = _cut(pa.schema([*place, ("alone", pa.bool_()), ("turns", TURNS)]), part_turns)
    # Stored once: computed a second time, the turns could be cut elsewhere.
    parts = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, f"{whose}, alone boolean, {pieces}"), "conversation-parts")

    # Only the few conversations at the borders of tasks, and very long ones, can have several parts.
    spread = parts.filter("not alone").withColumn("whose", F.struct("id"))
    said = spread.select("whose", F.struct("task", "number").alias("part"), F.explode("turns").alias("said"))
    said = said.select("whose", "part", F.md5(F.concat(F.length("said.role"), F.lit(":"), "said.role", "said.text")).alias("digest")).distinct()
    first = said.groupBy("whose", "digest").agg(F.min("part").alias("first"), F.count("*").alias("parts")).filter("parts > 1")
    seen = said.join(first, ["whose", "digest"]).filter(F.col("part") > F.col("first")).groupBy("part.task", "part.number").agg(F.collect_list("digest").alias("seen"))
    ends = [("first_turn", pa.int64()), ("last_turn", pa.int64()), ("first", pa.string()), ("last", pa.string())]
    summarise = _summarise(pa.schema([*place, ("ways", pa.list_(pa.list_(pa.int64()))), *ends]))
    connected = (
        spread.drop("whose").join(seen, ["task", "number"], "left")
        .select("id", "task", "number", "turns", "seen")
        .mapInArrow(summarise, f"{whose}, ways array<array<long>>, first_turn long, last_turn long, first string, last string")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("task", "number", "ways", "first_turn", "last_turn", "first", "last"))).alias("parts"))
        .select("parts")
        .mapInArrow(_connect, "task int, number int, before int, last int, final boolean, out_of_order int, same_turn int")
    )
    fields = [("audit", pa.string()), ("repaired", REPAIRED), *[(c, pa.int64()) for c in (*COUNTS, "least", "greatest")]]
    added = "audit string, repaired array<struct<role: string, text: string>>, " + ", ".join(f"{c} long" for c in (*COUNTS, "least", "greatest"))
    return (
        parts.join(seen, ["task", "number"], "left").join(connected, ["task", "number"], "left")
        .mapInArrow(_repair(pa.schema([*place, *fields])), f"{whose}, {added}")
        .withColumnRenamed("id", key)
    )


def _report(schema: pa.Schema):
    """Parts in order to one row per conversation; only one part is in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, digest = None, hashlib.sha256()

        def finished() -> dict:
            greatest, least = row.pop("greatest"), row.pop("least")
            gaps = 0 if least is None else greatest - least + 1 - row["n_numbers"]
            return row | {"gaps": gaps, "audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            rows = []
            for part in batch.to_pylist():
                if row is None or part["id"] != row["id"]:
                    if row is not None:
                        rows.append(finished())
                    row, digest, begun = {"id": part["id"], "audit": [], "least": None, "greatest": None, **dict.fromkeys(COUNTS, 0)}, hashlib.sha256(), False
                row["audit"].append(part["audit"])
                for count in COUNTS:
                    row[count] += part[count]
                if part["least"] is not None:
                    row["least"], row["greatest"] = part["least"] if row["least"] is None else row["least"], part["greatest"]
                for turn in part["repaired"]:
                    digest.update(f"{chr(10) * begun}{turn['role']}:{turn['text']}".encode())
                    begun = True
            yield _records(rows, schema)
        if row is not None:
            yield _records([finished()], schema)

    return run


def report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation from the parts that ``repair`` returns.

    ``gaps`` counts the turn numbers that are missing between the smallest and the largest one; ``repaired_sha256`` is the
    digest of the repaired turns, ``role:text`` each, joined by newlines. Since that is one digest over a whole
    conversation, one task reads its parts one after the other.
    """
    kind = repaired.schema[key].dataType
    longs = ("gaps", *COUNTS)
    schema = pa.schema([("id", to_arrow_type(kind)), *[(c, pa.int64()) for c in longs], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    parts = repaired.withColumnRenamed(key, "id").repartition("id").sortWithinPartitions("id", "task", "number")
    found = parts.mapInArrow(_report(schema), f"id {kind.simpleString()}, {', '.join(f'{c} long' for c in longs)}, audit string, repaired_sha256 string")
    return found.drop("n_numbers").withColumnRenamed("id", key)
