"""Reading markup that browsers accept, and time on markup that never closes."""

import gc
import time

import pyarrow as pa
import pytest

from screenline.sources import html
from screenline.sources.html import parse
from screenline.sources.pages import page_slices


def test_unquoted_values_keep_slashes_and_apostrophes():
    link = parse("<a class=cinemaname href=/kino/>Kino A</a>").children[0]
    assert (link.get("href"), link.children) == ("/kino/", ["Kino A"])
    assert parse("<h2 title=Don't>Film</h2>").children[0].children == ["Film"]
    assert parse("<i/>text").children[1] == "text"


@pytest.mark.parametrize("piece", ["<a x='", '<a x="', "<a ", '<a x=">" ', "<p title='>", "<!-- ", "<a ="])
def test_unclosed_markup_is_read_quickly(piece):
    start = time.monotonic()
    parse("<p>" + piece * (100_000 // len(piece)))
    assert time.monotonic() - start < 2


def test_end_tags_close_the_nearest_element_and_strays_cost_nothing():
    outer = parse("<div><p><b>x</i></p>y</div>z").children
    assert outer[1] == "z" and outer[0].children[1] == "y"
    start = time.monotonic()
    parse("<p>" * 15_000 + "</b>" * 15_000)
    assert time.monotonic() - start < 2


def test_attributes_are_read_once_for_equal_tags_and_only_if_asked_for(monkeypatch):
    read = []
    monkeypatch.setattr(html, "_attributes", lambda text, real=html._attributes: read.append(text) or real(text))
    page = parse("<p><b class=x>1</b><a href='/k?n=1'>2</a></p>" * 50)
    assert [b.text() for b in page.select(html.Selector("b.x"))] == ["1"] * 50
    assert [a.get("href") for a in page.select(html.Selector(".x, .y"))] == [None] * 50
    assert read == [" class=x"]


def test_text_of_a_page_leaves_out_scripts_and_templates_inside():
    page = parse("<p> a <template class=t>b<script>c</script>d</template><style>e</style>&amp; </p>")
    assert page.text() == "a&"
    assert page.select_one(html.Selector(".t")).text() == "bd"


def test_a_tree_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        parse("<div><p>text</p><p>more</p></div>" * 100)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_pages_are_parsed_in_slices_of_bounded_text():
    bodies = ["abc", None, "ż" * 4, "", "x" * 50, "y", None]
    parts = list(page_slices(pa.RecordBatch.from_pydict({"body": pa.array(bodies, pa.string())}), "body", 10))
    assert [p.column("body").to_pylist() for p in parts] == [["abc", None, "żżżż"], ["", "x" * 50], ["y", None]]
