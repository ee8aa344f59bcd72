"""Tests for main-text extraction on hand-written synthetic pages and the sample dataset."""

import html
import random
import re

from playledger.llm import extraction, queries
from playledger.llm.html_tokens import LINK_TEXT, TEXT
from tests.llm.support import generate_text, with_extra_columns, split_words

STORY = generate_text(1, 40)
MORE = generate_text(2, 30)
CHATTER = generate_text(3, 25)
LINKS = "".join(f'<div><a href="/{n}">Link {n}</a></div>' for n in range(12))
PAGES = {
    None: "",
    "": "",
    "just text, 1 < 2": "just text, 1 < 2",
    "<nav><a>Home</a></nav><footer>All rights reserved</footer>": "",
    "<p>Fish &amp; chips&#33; &lt;b&gt; caf&eacute;\n\t un<b>bro</b>ken<br>end": "Fish & chips! <b> café unbroken end",
    f'<title>T</title><script>a="</p><p>x"</script><!-- <p>y --><P title="a>b">{STORY}</P><style>p{{}}': STORY,
    f"<article><header><h1>Title</h1></header><p>{STORY}<aside>{LINKS}</aside><p>{MORE}<ul><li>End</ul></article>": (
        f"Title {STORY} {MORE} End"
    ),
    f'<div class="cookie-notice">{CHATTER}</div><div class="post has-sidebar"><p>{STORY}</div>'
    f'<section id="comments"><article><p>{CHATTER * 5}</article></section>': STORY,
    f"<div>Our site is great</div>{LINKS}<div><p><a>Read</a> {STORY}<p>{MORE}</div>{LINKS}<div>{CHATTER}</div>": (
        f"Read {STORY} {MORE}"
    ),
    f"<article><p>{STORY}<form>Sign up <input></form><article>{CHATTER}</article></article><div>{CHATTER}</div>": STORY,
    f'<form><nav><a>Home</a></nav><main><p class="ad">Buy now<p>{STORY}<p hidden>Secret</main></form>': STORY,
    f"<p>{STORY} &#{'9' * 5000};</span></div><a href='cut off": f"{STORY} �",
    "<article>one two</article><article>three four</article>": "one two",
    "<div>" * 5000 + f"<p>{STORY}" * 6000: " ".join([STORY] * 6000),
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, html string, label string")


def test_find_best_region_returns_maximum_subarray():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        start, end = extraction.find_best_region(scores)
        assert sum(scores[start:end]) == max(
            sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
        )


def test_extracts_main_text_with_prior_and_learned_weights(spark, data_dir):
    pages_df = with_extra_columns(
        make_pages_df(spark, [(None, *page) for page in PAGES.items()] * 2),
        "text",
        "id",
    )
    learned_weights = extraction.fit_token_weights(
        queries.read_table(spark, data_dir, "pages")
    )
    for weights in (extraction.fit_token_weights(pages_df), learned_weights):
        assert all(
            (weight > 0) == (token_type in (TEXT, LINK_TEXT))
            for token_type, weight in weights.items()
        )
        rows = extraction.extract_main_text(pages_df, weights).collect()
        assert [row.text for row in rows] == [row.label for row in rows]


def test_learns_div_paragraphs_from_labelled_pages(spark):
    def make_page(page_id):
        lines = [generate_text(f"{page_id} {line}", 3) for line in range(30)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            page_id,
            f"<section>Welcome</section><section>{body}</section><section>Bye</section>",
            " ".join(lines),
        )

    train_df = make_pages_df(spark, [make_page(page_id) for page_id in range(20)])
    held_out_df = make_pages_df(spark, [make_page(99)])
    assert (
        extraction.extract_main_text(held_out_df, extraction.compute_token_weights({}))
        .filter("text = label")
        .count()
        == 0
    )
    weights = extraction.fit_token_weights(train_df, "label", max_pages=10)
    assert (
        extraction.extract_main_text(held_out_df, weights)
        .filter("text = label")
        .count()
        == 1
    )


def test_empty_input(spark):
    pages_df = make_pages_df(spark, [])
    assert (
        extraction.extract_main_text(
            pages_df, extraction.fit_token_weights(pages_df)
        ).collect()
        == []
    )


def test_query_extracts_article_text_from_sample_pages(spark, large_dir):
    rows = (
        queries.main_text(spark, large_dir)
        .join(queries.read_table(spark, large_dir, "pages"), "page_id")
        .collect()
    )
    assert rows
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            split_words(html.unescape(re.sub("<[^>]*>", " ", article)))
        )
        assert row.n_chars == len(row.text)
