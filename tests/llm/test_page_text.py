"""Main text: what elements without text for readers hide, and what they must not."""

import time

import pytest

from tablescope.llm.page_text import Page, extract_main_text

#: Made-up markup around an article, and what readers see of it.
CASES = {
    "self_closed_svg": ('<svg viewBox="0 0 1 1"/><p>one</p><p>two</p>', ["one", "two"]),
    "self_closed_svg_before_another": ("<svg/><p>one</p><svg><text>icon</text></svg><p>two</p>", ["one", "two"]),
    "self_closed_inside_svg": ("<svg><title/><svg/><text>icon</text></svg><p>one</p>", ["one"]),
    "left_open_inside_svg": ("<svg><title>icon</svg><p>one</p>", ["one"]),
    "custom_elements": ("<svg-icon></svg-icon><button-bar></button-bar><p>one</p><title-card>two</title-card>",
                        ["one", "two"]),
    "never_closed": ("<div><svg><path d='M0'></div><p>one</p><button>menu</button><svg></svg><p>two</p>", ["one", "two"]),
    "never_closed_before_raw_text": ("<svg><p>one</p><script>let a = 1</script>", ["one"]),
    "nested": ("<object>a<object>b</object>c</object><template><div>d</div></template><p>one</p>", ["one"]),
    "closed_from_outside": ("<button><svg>menu</button><p>one</p></svg><p>two</p>", ["one", "two"]),
    "raw_text": ("<p>one</p><script>if (a </b) '<p>no</p>'</script ><STYLE>p</STYLE><p>two</p>", ["one", "two"]),
    "raw_text_to_the_end": ("<p>one</p><script>let a = '<p>no</p>'", ["one"]),
    "tag_in_comment_and_attribute": ("<!-- <svg> --><p title='<button>'>one</p><p>two</p>", ["one", "two"]),
}


@pytest.mark.parametrize("case", CASES)
def test_only_silent_elements_are_hidden(case):
    source, seen = CASES[case]
    assert [text for _, text in Page(source).runs] == seen


PROSE = ["The ferry left late that morning, and nobody on the quay seemed to mind the wait.",
         "By noon the wind had turned &amp; the captain   chose\n the longer way around the island.",
         "We ate bread and olives on the upper deck while the coast slid by, grey and then green.",
         "It was dark when the lights of the harbour came up, one after another, out of the water."]
READ = "\n\n".join(" ".join(text.replace("&amp;", "&").split()) for text in PROSE)
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in PROSE)
MENU = '<ul class="nav"><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About</a></li></ul>'
#: Made-up pages and their main text.
PAGES = {
    "named_container": (f"<body>{MENU}<div class='content'>{PARAGRAPHS}</div><footer>All rights reserved</footer>", READ),
    "in_body": (f"<html><body><h1>To the island</h1>{PARAGRAPHS}</body></html>", f"To the island\n\n{READ}"),
    "in_body_after_a_menu": (f"<body>{MENU}<h1>To the island</h1>{PARAGRAPHS}<div class='footer'>Copyright</div>",
                             f"To the island\n\n{READ}"),
    "unnamed_block": (f"<body><div>{PARAGRAPHS}</div></body>", READ),
    "unnamed_blocks": (f"<body><div><div>{PARAGRAPHS}</div></div></body>", READ),
    "fragment": (PARAGRAPHS, READ),
    "comments_after_it": (f"<article>{PARAGRAPHS}</article><div class='comments'><p>Lovely trip, thanks for this!</p></div>", READ),
    "null": (None, ""),
    "empty": ("", ""),
}


def test_main_text_of_whole_pages(spark):
    rows = [(i, html, name) for name, (html, _) in PAGES.items() for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").withColumnRenamed("text", "name")
    got = extract_main_text(pages).collect()
    assert len(got) == len(rows)
    assert {r.name: r.text for r in got} == {name: text for name, (_, text) in PAGES.items()}
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(pages.where("page_id > 9"), training_pages=50).count() == 0


def test_stray_end_tags_take_linear_time():
    start = time.process_time()
    Page("<div>" * 40_000 + "</p></section>" * 40_000)
    assert time.process_time() - start < 5
