"""Main-text extraction on valid pages that leave tags out, and on very deep ones."""

import time

import pytest

from fleetlake.llm import jobs, main_text

#: Pages made up for the test.
ARTICLE = "<article><h1>Title</h1><p>First, with commas, and more words.</p><p>Second, with commas too.</p></article>"
LINES = "Title\nFirst, with commas, and more words.\nSecond, with commas too."


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>T</title><meta charset=utf-8></head><body>{ARTICLE}</body></html>",
        f"<html><head><title>T</title><body>{ARTICLE}",
        f"<head><title>T</title><script>var a = '<p>';</script>{ARTICLE}",
        f"<!doctype html><title>T</title><link rel=x>{ARTICLE}",
        f"<head><style>p {{}}</style><nav>Menu</nav>{ARTICLE.replace('</p>', '')}",
        f"<html><head><title>T</title><body><ul id=menu><li><a href=/>A</a><li><a href=/b>B</a></ul>{ARTICLE}",
    ],
)
def test_tags_that_html_allows_to_leave_out(html):
    assert main_text.main_text(html) == LINES


def test_text_ends_a_head_without_end_tag():
    assert main_text.main_text("<head><title>T</title>Just text, and more.") == "Just text, and more."


def test_list_items_and_cells_without_end_tags_are_lines():
    assert main_text.main_text("<article><p>Intro, of a list:<ul><li>one<li>two <b>bold</ul><table><tr><td>a<td>b<tr><td>c</table>") == "Intro, of a list:\none\ntwo bold\na\nb\nc"


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<div><b>", "<span><p>"])
@pytest.mark.parametrize("ending", ["", "</i>", "</div>", "<p>x"])
def test_deep_pages_take_linear_time(opening, ending):
    count = 50_000 // opening.count("<")
    html = (opening + "a, ") * count + ending * 20_000
    start = time.process_time()
    found = main_text.main_text(html)
    assert time.process_time() - start < 5  # a walk to the root for each element would take minutes
    assert found


def test_job_counts_characters(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", ARTICLE), (2, None, None), (3, "v", "<p>é😀")], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/some/pages.parquet")
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    rows = {r["page_id"]: tuple(r) for r in jobs.extract_main_text(spark, f"{tmp_path}/some").collect()}
    assert rows == {1: (1, "u", LINES, len(LINES)), 2: (2, None, "", 0), 3: (3, "v", "é😀", 2)}
    assert jobs.extract_main_text(spark, f"{tmp_path}/none").count() == 0
