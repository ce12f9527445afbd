"""Main text of pages: how pages are cut into blocks, and accuracy on layouts left out of training."""

import random

import pytest

from filingmart.llm import pages

PARTS = [("div class='ad'", "div", False), ("nav", "nav", False), ("footer", "footer", False), ("div id=comments", "div", False)]


def made_page(seed):
    """A made-up page: some parts around an article, all of the same invented words."""
    rng = random.Random(seed)
    sentence = lambda: " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit", "amet"], k=rng.randint(1, 30))) + f" {rng.random()}."
    other = lambda: "".join(f"<{start}><p>{sentence()}</{end}>" for start, end, _ in rng.sample(PARTS, rng.randint(0, 4)))
    lines = [sentence() for _ in range(rng.randint(1, 6))]
    return other() + "<article>" + "".join(f"<p>{line}" for line in lines) + "</article>" + other(), "\n".join(lines)


@pytest.fixture(scope="module")
def model():
    return pages.fit([made_page(seed) for seed in range(80)])


def test_held_out_pages_give_their_main_text(model):
    for seed in range(100, 200):
        page, text = made_page(seed)
        assert "\n".join(model.main_blocks(page)) == text


@pytest.mark.parametrize("page, texts", [
    ("", []), (" \n ", []), ("plain  text", ["plain text"]), ("a < b &amp; c &lt;p&gt;", ["a < b & c <p>"]),
    ("<p>one<br>two<b> bold</b>er\n\n x</p>y", ["one two bolder x", "y"]),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
    ("<script>var t='</p><p>no</p>'</script><!-- <p>no</p> --><p>yes<!-- open", ["yes"]),
    ("<p title='a > b' class=\"x\">in</p></div></p>out<![if x]>", ["in", "out"]),
    ("<style>never closed <p>no", []), ("<P>A</P><P/>B<hr>C", ["A", "B", "C"]),
])
def test_blocks(page, texts):
    assert [text for text, _ in pages.blocks(page)] == texts


def test_block_features_name_their_surroundings():
    (_, features), (_, after) = pages.blocks("<div class='sideBar ads'><p>x</div><p>y")
    assert {"in div", "in p", "at p", "named side", "named bar", "named ad"} <= set(features)
    assert "in div" not in after and "in p" in after


def test_table_of_pages(spark, model):
    long_text = "long " * 200_000 + "end."
    rows = [(1, "u", f"<article><p>{long_text}</article>", 0), (2, None, None, 0), (2, None, None, 0), (None, "v", "<nav>Home</nav>", 0)]
    schema = "page_id long, url string, html string, text int"
    found = pages.main_text(spark.createDataFrame(rows, schema), model)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", long_text, len(long_text)), (2, None, "", 0), (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert pages.main_text(spark.createDataFrame([], schema), model).collect() == []


def test_model_from_a_table_uses_a_bounded_sample(spark):
    labelled = spark.createDataFrame([made_page(seed) for seed in range(300)] + [(None, "x")], "html string, text string")
    page, text = made_page(999)
    assert "\n".join(pages.fit_pages(labelled, at_most=100).main_blocks(page)) == text
    with pytest.raises(ValueError, match="no labelled page"):
        pages.fit_pages(labelled.limit(0))
