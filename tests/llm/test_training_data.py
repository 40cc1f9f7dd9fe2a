"""The training-data operators against direct Python versions, on small tables with odd rows."""

import itertools
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from fleetlake.llm import chat, decontaminate, main_text, near_duplicates, packing, quality, repeats, shards, topk, url_filter

#: Invented words; the texts below are made up for these tests.
WORDS = [f"{a}{b}" for a in ("ka", "Lo", "mi", "rü", "7s", "te") for b in ("n", "ro", "sil", "dux", "p-a", "fe")]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts():
    draw = random.Random(3)

    def text(n):
        return " ".join(draw.choices(WORDS, k=n))

    long, shared = text(4000), text(60)
    base = text(200).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (20, 90, 180)]
    return [
        text(80), None, "", " \n\t ", "one", text(4), text(5), text(19), text(20), long, long, *near, " ".join(base),
        f"{text(30)} {shared}\n{text(30)}", f"{shared}  {text(25)}", f"{text(8)} {shared}", "same " * 90, "same " * 40, text(80) + " x",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with ids out of order, a repeated row, a null source and columns whose names operators use too."""
    rows = [(100 - 3 * i, t, f"s{i % 3}" if i % 5 else None, i, "kept") for i, t in enumerate(made_texts())]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, draw string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_hold_every_row_once_in_equal_numbers(docs):
    rows = shards.shuffle_into_shards(docs, shards=4, bucket_bytes=2000).collect()
    assert Counter((r["doc_id"], r["text"], r["draw"]) for r in rows) == Counter((r["doc_id"], r["text"], r["draw"]) for r in docs.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shards.shuffle_into_shards(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_and_cut(spark, docs):
    texts = made_texts()
    items = [(1, " ".join(texts[15].split()[32:50])), (20, "one"), (3, None), (4, ""), (5, texts[9][300:900].upper()), (6, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = PLAIN.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    found = by_id(decontaminate.contamination(docs, benchmark))
    for row in docs.collect():
        words, hit, which = PLAIN.findall((row["text"] or "").translate(LOWER)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    which |= names
        got = found[row["doc_id"]]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(which))
    cleaned = decontaminate.decontaminate(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert decontaminate.contamination(cleaned.select("doc_id", "text"), benchmark.filter("item_id = 1")).filter("n_hit > 0").isEmpty()
    assert by_id(cleaned)[100]["text"] == texts[0]
    assert decontaminate.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()


def test_repeated_passages_stay_at_their_first_place_only(docs, monkeypatch):
    expected, seen = {}, set()
    for row in sorted(docs.distinct().collect(), key=lambda r: r["doc_id"]):
        words, gone = WORD.findall(row["text"] or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        expected[row["doc_id"]] = [w for i, w in enumerate(words) if i not in gone]
    for busy in (repeats.BUSY, 1):
        monkeypatch.setattr(repeats, "BUSY", busy)
        found = repeats.remove_repeats(docs).collect()
        assert len(found) == docs.count()
        assert {r["doc_id"]: WORD.findall(r["kept"] or "") for r in found} == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, monkeypatch):
    sets = {}
    for row in docs.collect():
        words = WORD.findall((row["text"] or "").translate(LOWER))
        n = min(5, len(words))
        sets[row["doc_id"]] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {k: new if v == old else v for k, v in component.items()}
    for size in (near_duplicates.BLOCK_SETS, 1):
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", size)
        found = near_duplicates.near_duplicates(docs).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    kept = near_duplicates.keep_one(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_texts_with_a_shared_opening_link_only_with_their_copies(spark, monkeypatch):
    """Half of each text is the same everywhere; every tenth text has a copy with one more word."""
    draw = random.Random(8)
    opening = " ".join(draw.choices(WORDS, k=60))
    texts = [f"{opening} {' '.join(draw.choices(WORDS, k=50))}" for _ in range(60)]
    rows = [*enumerate(texts), *((100 + i, f"{t} more") for i, t in enumerate(texts) if i % 10 == 0)]
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component"] for r in found.collect()} == {i: i % 100 for i, _ in rows}


def test_different_texts_with_one_key_are_judged_apart(spark):
    texts = made_texts()
    rows = [(1, texts[0]), (1, texts[15]), (1, texts[0]), (2, texts[0]), (3, None), (None, texts[0])]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (1, texts[15]), (3, None), (None, texts[0])])


def test_packed_pieces_restore_every_document_and_mix_sources(spark, docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack(docs.distinct(), f"{folder}/byte_bpe_50k.tiktoken", length=64, quantum=16).toPandas()
    joined = pieces.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    for row in docs.distinct().collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(joined[row["doc_id"]], "<u4").tolist() == [*ids, 0]
    places = pieces.assign(place=pieces.sequence_id * 64 + pieces.offset).sort_values("place")
    assert (places.place.to_numpy() == np.cumsum(places.length.to_numpy()) - places.length.to_numpy()).all()
    rows = [(i, "word " * 400, "ab"[i % 4 == 0]) for i in range(40)]
    mixed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), f"{folder}/byte_bpe_50k.tiktoken").toPandas()
    share = mixed.assign(b=mixed.length * (mixed.doc_id % 4 == 0)).groupby("sequence_id")[["b", "length"]].sum()[:-1]
    assert (abs(share.b / share.length - 0.25) <= 128 / 1024).all()


def test_sources_of_the_shared_queue_keep_their_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 2)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    rows = [(100 * s + i, f"word {i}" + " word" * (300 + s), "abcde"[s]) for s in range(5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for targets in (None, {"a": 0.3, "b": 0.2, "c": 0.2, "d": 0.2, "e": 0.1}):
        pieces = packing.pack(docs, path, quantum=16, targets=targets).toPandas()
        places = pieces.assign(place=pieces.sequence_id * 1024 + pieces.offset).sort_values("place")
        assert (places.place.to_numpy() == np.cumsum(places.length.to_numpy()) - places.length.to_numpy()).all()
        sizes = pieces.groupby("doc_id").agg(length=("length", "sum"), whole=("doc_tokens", "max"))
        assert len(sizes) == len(rows) and (sizes.length == sizes.whole).all()
        joined = pieces.sort_values("start").groupby("doc_id").ids.agg(b"".join)
        encode = packing.WordEncoder(path)
        assert all(joined[i] == encode(text) + bytes(4) for i, text, _ in rows)
        mixed = pieces[pieces.sequence_id < 30].groupby(["sequence_id", pieces.doc_id // 100]).length.sum().unstack(fill_value=0) / 1024
        shares = [targets[s] for s in "abcde"] if targets else [0.2] * 5
        assert (abs(mixed - shares) <= 4 * 16 / 1024).all(axis=None)


def test_quality_network_learns_and_scores_whole_texts(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS, k=60)) + (" $$$ ### $$$" * 5 if i % 3 == 0 else "")) for i in range(1500)]
    texts = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(1500)], "doc_id long, quality int")
    network = quality.train(texts, labels, usable=lambda key: key < 1200)
    scored = by_id(quality.score(texts, network))
    assert np.mean([(scored[i]["score"] > 0.5) == (i % 3 != 0) for i in range(1200, 1500)]) > 0.95
    assert scored[900]["score"] == scored[901]["score"] and 0 <= scored[900]["score"] <= 1
    clean, junk = quality.chunks_of("x" * 5000), quality.chunks_of("x" * 4990 + "$" * 10)
    assert (clean[:-1] == junk[:-1]).all() and (clean[-1] != junk[-1]).any()


def test_all_documents_stay_without_labels_to_learn_from(spark, docs, tmp_path):
    for name, labels in (("none", []), ("others", [(-1, 0), (-2, 1)]), ("one kind", [(100, 0), (97, 0)])):
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        kept = corpus_pipeline.keep_good_text(spark, docs, f"{tmp_path}/{name}")
        assert kept.columns == docs.columns and kept.count() == docs.count()


def test_bit_sliced_search_equals_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = [v.tolist() for v in draw.normal(0, 0.2, (300, 12))]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [float("nan")] * 12, [None] * 12, vectors[9]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = topk.nearest(table, table.filter("vec_id % 20 = 0"), k=7, block_rows=64, block_queries=4).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in enumerate(vectors) if i not in (5, 6, 7)}
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_repeated_queries_keep_all_their_neighbours(spark):
    table = spark.createDataFrame([(i, [i / 8, 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    query = table.filter("vec_id = 3")
    found = topk.nearest(table, query.union(query).union(query), k=10).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(n + 1, 29 - n) for n in range(10)]


def test_large_components_are_scored_exactly(spark):
    draw = np.random.default_rng(2)
    vectors = [(draw.normal(0, 1, 3) * 10.0 ** draw.choice([0, 3, 5, 12, 200, 307], 3)).tolist() for _ in range(80)]
    vectors += [[20_000.0, 0.5, 0.0], [16_384.0, 1.0, 0.0], [0.1, 0.2, 0.3], [float("inf"), 1.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = topk.nearest(table, table, k=60, block_rows=20, block_queries=30).collect()
    whole = [[math.floor(Fraction(x) * 1024) for x in v] for v in vectors[:-1]]
    expected = set()
    for q, query in enumerate(whole):
        best = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in enumerate(whole) if i != q)[:60]
        expected |= {(q, n + 1, i, -s if -(2**63) <= -s < 2**63 else None) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_urls_follow_the_longest_rule(spark):
    rules = [url_filter.Rule("org", "/", True), url_filter.Rule("a.org", "/x", False), url_filter.Rule("com", "/", False)]
    urls = ["http://A.org/x1?q=/", "https://b.a.org/y", "http://ba.org/x", "http://a.org", None, "no scheme", "http://n.net/p#f", "http://c.com/"]
    judged = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    rows = {r["page_id"]: r for r in judged.collect()}
    assert [rows[i]["rule"] for i in range(8)] == ["a.org/x", "org/", "org/", None, None, None, None, "com/"]
    assert [rows[i]["verdict"] for i in (0, 1, 7)] == ["block", "allow", "block"]
    assert (rows[0]["host"], rows[0]["path"], rows[5]["host"], rows[6]["path"]) == ("a.org", "/x1", "", "/p")


def test_shares_of_host_suffixes_are_spread_over_tasks(spark):
    urls = spark.createDataFrame([(f"http://{h}.b.org/",) for h in "aaab"], "url string")
    frame, _ = url_filter.with_features(urls, "url")
    assert sorted(r["site_share"] for r in frame.collect()) == [0.25, 0.75, 0.75, 0.75]
    assert "SinglePartition" not in frame._jdf.queryExecution().toString()


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    html = (
        "<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies, many, many.</div><article><h1>Head &amp; tail</h1><p>First  <b>bold</b>\n text, with commas, and more."
        "<p>Second<br>line</p><form>Your mail</form></article><div id=comments><p>Nice, nice, nice, very nice.</p></div><footer>&copy; me</footer>"
    )
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p>cut off <b>her")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()}
    assert found == {1: "Head & tail\nFirst bold text, with commas, and more.\nSecond line", 2: "", 3: "", 4: "cut off her"}


def test_missing_speakers_are_recovered(spark):
    # A dialogue made up for the test, with markers missing or in front of the text.
    said = [("System", "Be brief."), ("human", "What is a byte?"), (None, "Eight bits."), (None, "User: And a word?"), ("AI", None), (None, "Thanks, and a page?")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(said)]
    found = chat.format_turns(spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    assert [r["role"] for r in found] == ["system", "user", "assistant", "user", "assistant", "user"]
    assert found[3]["rendered"] == "<|user|>\nAnd a word?\n<|end|>\n" and found[4]["text"] == ""


def test_long_conversations_are_decoded_as_a_whole(spark):
    # Turns made up for the test: few have a marker, and some speak twice in a row.
    draw = random.Random(4)
    rows = [(1, i, draw.choice(["user", "assistant", *[None] * 6]), draw.choice(["Well.", "Well?"]) + f" {i}" * (i % 2)) for i in range(-700, 1800)]
    rows += [(2, 511, "user", "One"), (2, 512, None, "Two."), (2, 513, "user", "Three")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"]): r["role"] for r in chat.format_turns(table).collect()}
    assert [found[2, i] for i in (511, 512, 513)] == ["user", "assistant", "user"]
    described = chat.described(table.toDF("id", "turn", "marker", "text")).orderBy("id", "turn").collect()
    chances = chat.learn(chat.described(table.toDF("id", "turn", "marker", "text")))
    for conversation in (1, 2):
        turns = [r.asDict() for r in described if r["id"] == conversation]
        scores, paths = chat.best_paths(chances.evidence(turns), chances)
        whole = paths[:, chat.NOTHING, scores[chat.NOTHING].argmax()]
        assert [found[conversation, t["turn"]] for t in turns] == [chat.ROLES[i] for i in whole]
