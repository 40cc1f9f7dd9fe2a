"""Licence scanning against a direct matcher that tries every way to read a template."""

import random

import pytest

from fleetlake.llm import jobs, license_scan
from fleetlake.llm.license_scan import MARKUP, MENTIONS, NOTICES, Automaton, Template

#: Templates made up for the test: nested and neighbouring options, free words, and one that begins another.
TEMPLATES = [
    Template("plain", "a b"), Template("short", "a", True), Template("option", "a [[b [[c]] ]] d"), Template("free", "b <<2>> d [[a]]"),
    Template("both", "c [[a]] [[a]] <<1>> c"), Template("tail", "d <<3>>"),
]


def ends(markup, text, at):
    """All places where a template that starts at ``at`` can end."""
    if not markup:
        return {at}
    part, *rest = markup
    if part == "[[":
        depth = 1
        for i, token in enumerate(rest):
            depth += (token == "[[") - (token == "]]")
            if not depth:
                return ends(rest[:i] + rest[i + 1 :], text, at) | ends(rest[i + 1 :], text, at)
    if part.startswith("<<"):
        return set().union(*(ends(rest, text, at + n) for n in range(int(part[2:-2]) + 1) if at + n <= len(text)))
    return ends(rest, text, at + 1) if at < len(text) and text[at] == part else set()


def test_every_template_is_found_where_it_can_be_read():
    draw, automaton = random.Random(5), Automaton(TEMPLATES)
    for _ in range(500):
        text = draw.choices("aabbccdx", k=draw.randint(0, 14))
        expected = {(t, s, max(found)) for t, template in enumerate(TEMPLATES) for s in range(len(text)) if (found := ends([m[0] for m in MARKUP.finditer(template.markup)], text, s))}
        assert set(automaton.scan(text)) == expected


@pytest.mark.parametrize("markup", ["", "[[a]]", "<<3>> a", "[[a b"])
def test_templates_without_a_beginning_are_refused(markup):
    with pytest.raises(ValueError):
        Automaton([Template("bad", markup)])


def test_whole_licences_are_found_with_other_holders_and_without_optional_parts(spark):
    mit = next(t.markup for t in NOTICES if t.label == "mit")
    bsd = next(t.markup for t in NOTICES if t.label == "bsd-3-clause").replace("[[1]]", "1.").replace("[[2]]", "*").replace("[[3]]", "")
    texts = {
        1: mit.replace("[[including the next paragraph]]", "").title(),
        2: bsd.replace("<<12>>", "ACME (Inc.)"),
        3: mit.replace("fitness", "fatness"),
        4: "Under the GNU General Public License, version 3. Under the MIT License; under\nthe mit LICENSE!",
        5: None,
        6: "x " * 300_000 + "CC-BY-NC",
        7: "Copyright (c) 2020 Jane Doe\nAll rights reserved",
    }
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "places long, text string, in_0 string")
    found = {r["text"]: r for r in license_scan.scan(docs).collect()}
    assert {i: {p["label"] for p in found[t]["places"]} for i, t in texts.items()} == {
        1: {"mit"}, 2: {"bsd-3-clause"}, 3: set(), 4: {"gpl-3", "mit"}, 5: set(), 6: {"cc-by-nc"}, 7: {"all-rights-reserved"},
    }
    assert found[texts[1]]["n_covered"] == found[texts[1]]["n_words"] and found[None]["in_0"] == "mine"


def test_job_counts_mentions(spark, tmp_path):
    texts = ["É under the MIT License under the MIT license", "cc by nc, Apache License (Version 2) cc by nc", "gnu public license 2", "GNU General Public License v3", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.scan_licenses(spark, f"{tmp_path}/some").collect()}
    for i, text in enumerate(texts):
        split = license_scan.words(text)
        starts = [(s, t.label) for t in MENTIONS for s in range(len(split)) if split[s : s + len(t.markup.split())] == t.markup.split()]
        assert rows[i]["n_words"] == len(split) and rows[i]["n_base"] == len(starts)
        assert (rows[i]["first_word"], rows[i]["last_word"]) == ((min(starts)[0], max(starts)[0]) if starts else (None, None))
        assert rows[i]["base_labels"] == ",".join(sorted({label for _, label in starts}))
    assert [rows[i]["labels"] for i in range(6)] == ["mit", "apache-2,cc-by-nc", "", "gpl-3", "", ""]
    assert rows[0]["score"] == 8 / 9 and rows[5]["score"] == 0
    assert jobs.scan_licenses(spark, f"{tmp_path}/none").count() == 0
