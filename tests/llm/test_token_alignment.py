"""Token alignment against a direct version that encodes whole texts and cuts at common ends."""

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import jobs, token_alignment

#: Invented texts with odd white space, special-token strings and characters that the piece model alters.
TEXTS = [
    "Tokens meet, or they don't.", " two  spaces \n\t and\r\n lines ", "naïve café 😀😀 中文字符", "a <|endoftext|> b </s> <0x41>",
    "U+2581 ▁ is altered", "", None, " ", "=" * 3000, "x" * 40 + " " * 700 + "end", "Tokens meet, or they don't.", "don't they meet?",
    "longword" * 200 + " " + "né" * 900,
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def direct(texts, paths):
    """Per text: groups of (A ids, B ids), from the tokenizers' own output for the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[2]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    # Bytes that print as themselves in byte-level vocabularies; the others follow from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in plain)}
    for text in texts:
        if not text:
            yield []
            continue
        spaced = f" {text}"
        a_ids, b_ids = a.encode(spaced, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
            yield []
            continue
        a_ends, b_ends = (list(accumulate(map(len, found))) for found in (a_bytes, b_bytes))
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))))
            start = end
        yield groups


def expected(texts, paths):
    found = list(direct(texts, paths))
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in found]
    counts = Counter(pair for each in links for pair in each)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = []
    for groups, pairs in zip(found, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(n for pair, n in pairs.items() if counts[pair] == highest[pair[0]])
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(pairs.values()), best, sum(counts[p] * n for p, n in pairs.items()), text))
    return rows, counts


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_LINKS, 40, 0])
def test_alignment_equals_the_direct_version(spark, paths, frequent):
    """Also when most links are too rare to be sent to every task."""
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "links long, text string").repartition(3)
    aligned, counted = token_alignment.align(docs, *paths[:2], keep=["links"], frequent=frequent)
    rows, counts = expected(TEXTS, paths)
    assert {r[0]: r[1:] for r in aligned.collect()} == dict(enumerate(rows))
    assert {(r["a"], r["b"]): r["documents"] for r in counted.collect()} == counts


def test_small_memory_of_words_changes_nothing(paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 5)
    aligner = token_alignment.Aligner(*paths[:2])
    for text, row in zip(TEXTS, expected(TEXTS, paths)[0]):
        columns, names = aligner.align(pa.array([text, text], pa.string()))
        assert dict(zip(names, columns))["groups"].to_pylist() == [row[-1]] * 2


def test_pointer_jumping_follows_long_chains():
    """Tokens that overlap one after the other without a common end until the last."""
    a_ends, b_ends = np.arange(2, 20_001, 2), np.append(np.arange(1, 20_000, 2), 20_000)
    a_last, b_last = token_alignment.last_of_group(a_ends, b_ends)
    assert set(a_last) == set(b_last) == {len(b_ends) - 1}


def test_job_has_digests_and_takes_an_empty_table(spark, tmp_path, paths):
    import hashlib

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.align_tokens(spark, f"{tmp_path}/some").collect()}
    for i, row in enumerate(expected(TEXTS, paths)[0]):
        assert rows[i]["groups_sha256"] == (hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "")
    assert jobs.align_tokens(spark, f"{tmp_path}/none").count() == 0
