"""Chat formatting: named speakers, what is learnt from them, and the decoder against all role sequences."""

import itertools
import random

import numpy as np

from fleetlake.llm import chat, jobs

#: Turns made up for the test.
TEXTS = ["Well.", "Why so?", "You are a helper.\nAlways be kind.", "- one\n- two", "Please help me, thanks", "", None]


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_named_speakers_keep_their_roles(spark):
    rows = [(1, i, "user", t) for i, t in enumerate(TEXTS)] + [(2, 0, "assistant", "A?"), (2, 1, " SYSTEM ", "B"), (2, 2, None, "**Human**: C"), (2, 3, "gpt", "User: D")]
    found = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in chat.format_turns(table(spark, rows)).collect()}
    assert [found[1, i] for i in range(len(TEXTS))] == [("user", t or "") for t in TEXTS]
    assert [found[2, i] for i in range(4)] == [("assistant", "A?"), ("system", "B"), ("user", "C"), ("assistant", "D")]


def test_decoder_finds_the_best_of_all_role_sequences():
    draw = np.random.default_rng(3)
    for trial in range(60):
        counts = {(r, int(s)): int(draw.integers(1, 50)) for r in range(3) for s in draw.integers(0, 1 << len(chat.FEATURES), 20)}
        chances = chat.Chances.learnt({r: int(draw.integers(9)) for r in range(3)}, {(r, s): int(draw.integers(99)) for r in range(3) for s in range(3)}, counts)
        turns = [{"named": draw.choice([None, None, 0, 1, 2]), "signs": int(draw.integers(1 << len(chat.FEATURES)))} for _ in range(trial % 6 + 1)]
        seen = chances.evidence(turns)

        def score(roles):
            return chances.start[roles[0]] + sum(chances.step[a, b] for a, b in zip(roles, roles[1:])) + sum(seen[i, r] for i, r in enumerate(roles))

        scores, paths = chat.best_paths(seen, chances)
        last = scores[chat.NOTHING].argmax()
        best = max(map(score, itertools.product(range(3), repeat=len(turns))))
        assert scores[chat.NOTHING, last] == best == score(paths[:, chat.NOTHING, last])


def test_habits_of_marked_speakers_are_learnt(spark):
    """In these transcripts assistants begin, and only they ask questions."""
    draw, rows = random.Random(6), []
    for c in range(200):
        for i in range(6):
            role = ("assistant", "user")[i % 2]
            rows.append((c, i, role if draw.random() < 0.6 or c == 7 else None, "How is it?" if role == "assistant" else "It is fine."))
    found = chat.format_turns(table(spark, rows)).collect()
    assert len(found) == 1200 and all(r["role"] == ("assistant", "user")[r["turn"] % 2] for r in found)


def test_job_takes_an_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/conversations.parquet")
    assert jobs.format_conversations(spark, str(tmp_path)).count() == 0
