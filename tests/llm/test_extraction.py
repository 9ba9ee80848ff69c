from __future__ import annotations

import html
import random
import re

import pyarrow as pa
import pytest

from creditflow.llm.extraction import extract_main_text
from creditflow.llm.html_blocks import extract_candidate_blocks
from creditflow.llm.queries import page_texts
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    read_parquet_rows,
    make_df,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("plain \n text &amp; &#233;&lt;b&gt; 1 < 2", ["plain text & é<b> 1 < 2"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a<b>b</b>c<br>d",
            ["abc", "d"],
        ),
        (
            "<header>x</header><div>x</div><article><header><h1>head</h1></header>body</article>",
            ["head", "body"],
        ),
        (
            "<main>a<aside>x</aside><form>x</form><p class='cookie-notice'>x<p>b<span hidden>x</span></main>",
            ["a", "b"],
        ),
        (
            "<article>a</article><section id='userComments'><article>x</article></section><footer>x",
            ["a"],
        ),
        ("<form><div class='has-sidebar'><article>a</article></div></form>", ["a"]),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul></div><p>see <a>this</a> for more</p>",
            ["see this for more"],
        ),
        ("<![if x]><![odd[y]]><p title='a>b'>a</p><svg><text>x</text></svg>", ["a"]),
        (
            "<div id='sidebar-wrap'><article class='comments-open'><h1>a</h1>b<p class='ad'>x</article>x",
            ["a", "b"],
        ),
        ("<p>a</p><div class='related'><article><h1>x</h1></article></div>", ["a"]),
        (
            "<aside><article><h1>x</h1></article></aside><div id='comments'><article>x</article></div>",
            [],
        ),
    ],
)
def test_extracts_candidate_blocks_from_markup(page, blocks):
    assert extract_candidate_blocks(page)[0] == blocks


@pytest.mark.parametrize("bin_bytes", [2**22, 30_000])
def test_removes_boilerplate_per_host_regardless_of_bin_size(spark, bin_bytes):
    rng = random.Random(13)
    banner, disclaimer, promo, quote = (
        random_text(rng, size) for size in (9, 20, 12, 15)
    )
    rows, expected = [], []

    def add_page(url, page, expected_text):
        rows.append((len(rows), url, page))
        expected.append(expected_text)

    for i in range(300):
        text = f"The {random_text(rng, 40)}" + (f" {quote}" if i % 3 == 0 else "")
        page = f"<div>{banner}</div><div>Print</div><div>{text} {promo}</div><div>{disclaimer}</div>"
        add_page(f"{rng.choice(['http', 'https'])}://Big.example:80/{i}", page, text)
    for i in range(10):
        text = random_text(rng, 30) + (f" {quote}" if i < 7 else "")
        add_page(
            f"https://marked.example/{i}",
            f"<article><p>{text}</p><p>{promo}</p></article>",
            text,
        )
    for i in range(3):
        add_page(f"https://copies.example/{i}", f"<p>{quote}</p>", quote)
        add_page(None, f"<p>{disclaimer}</p><p>own {i}</p>", f"{disclaimer} own {i}")
    long_text = random_text(rng, 50_000)
    add_page(
        "https://alone.example/",
        f"<p>{banner}</p><p>{long_text}</p><p>{banner}</p>",
        f"{banner} {long_text} {banner}",
    )
    add_page("https://big.example/null", None, "")
    add_page("", "", "")

    result = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA), bin_bytes=bin_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in result] == expected
    assert [row.url for row in result] == [url for _, url, _ in rows]
    assert result[0].n_template_words == 42


@pytest.mark.parametrize("bin_bytes", [2**22, 2000])
def test_bin_size_does_not_affect_hosts_with_few_large_pages(spark, bin_bytes):
    rng, rows, expected = random.Random(15), [], []
    for host, (n_pages, n_with_notice) in enumerate(
        [(1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 3), (9, 5), (10, 5)] * 4
    ):
        notice = random_text(rng, 20)
        for i in range(n_pages):
            blocks = [random_text(rng, 100)] + [notice] * (i < n_with_notice)
            rows.append(
                (len(rows), f"https://host{host}.example/{i}", "<p>".join(blocks))
            )
            expected.append(
                blocks[0] if n_with_notice > max(1, n_pages / 2) else " ".join(blocks)
            )
    result = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA), bin_bytes=bin_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in result] == expected


@pytest.mark.parametrize("bin_bytes", [2**22, 4000])
def test_removes_section_boilerplate_but_keeps_articles_without_semantic_tags(
    spark, bin_bytes
):
    rng, rows, expected = random.Random(16), [], []
    banner, notice, quote = (random_text(rng, size) for size in (9, 80, 15))
    menu = [random_text(rng, 2) for _ in range(4)]
    article = [random_text(rng, 30) for _ in range(4)]

    def add_page(blocks, template=(), start="", host="big"):
        page = start + "".join(f"<div>{block}</div>" for block in (*blocks, *template))
        rows.append(
            (
                len(rows),
                f"https://{host}.example/{len(rows)}",
                f"<div>{banner}</div>{page}",
            )
        )
        expected.append(" ".join(blocks))

    for _ in range(30):
        add_page([random_text(rng, 40)], [notice])
    for i in range(10):
        add_page([random_text(rng, 40)], menu)
        add_page(
            [random_text(rng, 20), "Summary", random_text(rng, 20)] + [quote] * (i > 0)
        )
        add_page([random_text(rng, 200), notice], start="<article>")
        add_page([random_text(rng, 40)] + [notice] * (i == 0), host="other")
        add_page(article)
        add_page(
            [
                replace_random_words(rng, block, int(position == i % 4))
                for position, block in enumerate(article)
            ]
        )

    result = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA), bin_bytes=bin_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in result] == expected
    assert result[0].n_template_words == 89


def test_preserves_text_of_near_duplicate_articles(spark):
    rng = random.Random(14)
    article = random_text(rng, 200)
    texts = [replace_random_words(rng, article, 1) for _ in range(12)]
    rows = [
        (i, f"https://mirror.example/{i}", f"<article>{text}")
        for i, text in enumerate(texts)
    ]
    result = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.text, row.n_template_words) for row in result] == [
        (text, 0) for text in texts
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 2, [(1, "a.example", "<p>twice</p>")] * 2]
)
def test_returns_one_row_per_input_row(spark, rows):
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).collect()
    assert [(row.page_id, row.text) for row in result] == [
        (key, "twice" if page else "") for key, _, page in rows
    ]


def test_report_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for row in read_parquet_rows(sample_dir, "pages"):
        article = re.search(r"(?s)<article>(.*)</article>", row["html"])[1]
        expected[row["page_id"]] = " ".join(
            html.unescape(re.sub(r"<[^>]*>", " ", article)).split()
        )
    report = page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in report} == expected
    assert all(row.n_chars == len(row.text) for row in report)
