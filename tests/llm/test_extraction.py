"""Tests for main text extraction from HTML. All pages and URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleflow.llm import extraction, queries
from candleflow.llm.extraction import BoilerplateConfig, extract_main_text
from candleflow.llm.html_blocks import page_blocks
from candleflow.llm.suffix_array import count_sharing_documents, build_suffix_array
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    )


def to_html_paragraphs(*texts):
    return "".join(f"<p>{text}" for text in texts)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_suffix_array_matches_brute_force_search(docs, length):
    docs = [[3 + doc_id, *doc] for doc_id, doc in enumerate(docs)]
    tokens = sum(docs, [])
    doc_ids = [doc_id for doc_id, doc in enumerate(docs) for _ in doc]
    windows = [tokens[start : start + length] for start in range(len(tokens))]
    starts, _ = build_suffix_array(np.array(tokens), length)
    assert [windows[start] for start in starts] == sorted(windows)

    doc_counts = [
        len({n for n, other in zip(doc_ids, windows) if other == window})
        for window in windows
    ]
    expected = [
        max(doc_counts[max(i - length + 1, 0) : i + 1]) for i in range(len(tokens))
    ]
    assert (
        count_sharing_documents(np.array(tokens), np.array(doc_ids), length).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [4 << 20, 60_000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_bytes):
    quotation = generate_text(7, 20)
    articles = {
        n: [
            generate_text(100 + n, 40),
            *[quotation] * (n % 5 == 0),
            generate_text(300 + n, 25),
        ]
        for n in range(120)
    }
    rows = [
        (
            n,
            f"https://News.example/{n}",
            f"<div class=a>{generate_text(1, 12)}</div><div class=b>{generate_text(10 + n % 4, 15)}</div>"
            f"<div>{to_html_paragraphs(*blocks, generate_text(2, 14))}</div><div class=c>{generate_text(3, 20)} {n}</div>",
        )
        for n, blocks in articles.items()
    ]
    actual = collect_by_id(
        extract_main_text(
            pages(spark, rows), BoilerplateConfig(shard_bytes=shard_bytes)
        ),
        "page_id",
    )
    assert {n: row.text.split("\n\n") for n, row in actual.items()} == articles
    assert {row.n_repeated for row in actual.values()} == {4}


def test_removes_site_wide_notice_but_preserves_duplicate_pages_and_other_hosts(spark):
    notice = generate_text(1, 15)
    story = generate_text(2, 200)
    blocks_by_url = {
        **{
            f"http://a.example/{n}": [generate_text(10 + n, 30), notice]
            for n in range(6)
        },
        **{
            f"http://b.example/{n}": [replace_random_words(story, n % 2, n), notice]
            for n in range(8)
        },
        "http://c.example/": [generate_text(3, 30), notice],
    }
    rows = [
        (0, url, f"<article>{to_html_paragraphs(*blocks)}</article>")
        for url, blocks in blocks_by_url.items()
    ]
    for url, row in collect_by_id(extract_main_text(pages(spark, rows)), "url").items():
        assert row.text.split("\n\n") == blocks_by_url[url][: 1 if "//a." in url else 2]


@pytest.mark.parametrize("shard_pages", [7, 128, 10_000])
def test_removes_rare_and_rotating_notices_at_any_shard_size(spark, shard_pages):
    def make_page(host, n, *divs):
        inner_html = "".join(
            f"<div class={css_class}>{text}</div>" for css_class, text in divs
        )
        return (
            n,
            f"http://{host}.example/{n}",
            f"<article><p>{generate_text(n, 30)}</p>{inner_html}</article>",
        )

    notice = ("rare", generate_text(5_000, 15))
    rows = [
        *(
            make_page(
                "a",
                n,
                ("tip", generate_text(6_000 + n % 400, 15)),
                *[notice] * (n % 100 == 0),
            )
            for n in range(1_000)
        ),
        *(make_page("b", n, notice) for n in range(1_000, 1_004)),
    ]
    result_df = extract_main_text(
        pages(spark, rows), BoilerplateConfig(shard_pages=shard_pages)
    )
    assert {row.page_id: row.text.split("\n\n") for row in result_df.collect()} == {
        n: [generate_text(n, 30), *[notice[1]] * (n >= 1_000)] for n, _, _ in rows
    }


def reference_shared_page_counts(rows, length):
    """Yield each block's word count and how many same-host pages share n-grams covering 80% of it."""
    tokenized_pages, ngram_page_counts = [], Counter()
    for _, url, html in rows:
        tokens = [
            ((url, block.slot, token), block_index if is_word else None)
            for block_index, block in enumerate(page_blocks(html))
            for is_word, text in enumerate((block.tags, block.text))
            for token in text.split()
        ][1:]
        ngrams = [tokens[i : i + length] for i in range(len(tokens) - length + 1)]
        ngrams = [tuple(token for token, _ in ngram) for ngram in ngrams]
        ngram_page_counts.update(set(ngrams))
        tokenized_pages.append((tokens, ngrams))
    for tokens, ngrams in tokenized_pages:
        counts_by_block = {}
        for i, (_, block_index) in enumerate(tokens):
            covering_ngrams = ngrams[max(i - length + 1, 0) : i + 1]
            counts_by_block.setdefault(block_index, []).append(
                max(map(ngram_page_counts.get, covering_ngrams), default=1)
            )
        for counts in (
            sorted(values)
            for block_index, values in counts_by_block.items()
            if block_index is not None
        ):
            yield len(counts), counts[-math.ceil(0.8 * len(counts))]


def test_sharded_page_counts_match_brute_force_search(spark):
    rng = random.Random(1)
    config = BoilerplateConfig(length=5, shard_pages=9)

    def make_block():
        words = " ".join(rng.choices("abc", k=rng.randrange(40)))
        return f"<div class={rng.choice('xy')}>{words}</div>"

    def load_page_counts(path, inbox):
        return dict(
            extraction._load_blocks_with_page_counts(path, inbox, 5)[
                ["words", "sharing"]
            ]
        )

    rows = [
        (n, f"//{n % 3}.example", "".join(make_block() for _ in range(n % 5)))
        for n in range(300)
    ]
    shards, totals = extraction._shard_and_count_substrings(pages(spark, rows), config)
    actual = shards.map(
        load_page_counts, "words BIGINT, sharing BIGINT", totals
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_shared_page_counts(rows, 5))


def test_page_texts_query_needs_repetition_detection_for_varied_layouts(
    spark, tmp_path
):
    layouts = [
        "<table><tr><td class=l>{menu}<td><h1>{title}</h1>{body}<center>{legal}</table>",
        "<div class=x>{menu}</div><h1>{title}</h1>{body}<div class=y>{tip}</div><p>{legal} {n}",
        "<nav>{next}</nav><article><h1>{title}</h1><div class=z>{tip}</div>{body}</article>",
        "<main><h1>{title}</h1>{body}<div class=n><a href=n>{next}</a></div><p>{legal}</main>",
    ]
    rows, expected = [], {}
    for n in range(200):
        title = generate_text(n, 10)
        body = [generate_text(1_000 + n, 40), generate_text(2_000 + n, 30)]
        boilerplate = {
            "menu": generate_text(7_000, 9),
            "legal": generate_text(7_001, 25),
            "tip": generate_text(~n % 7, 12),
        }
        page_fields = {
            "title": title,
            "body": to_html_paragraphs(*body),
            "next": generate_text((n + 4) % 200, 10),
            "n": n,
        }
        # Duplicate one page per host under enough URLs to outnumber the host's other pages.
        for copy_index in range(100 if n < 4 else 1):
            url = f"http://{n % 4}.example/{n}/{copy_index}"
            rows.append((n, url, layouts[n % 4].format(**page_fields, **boilerplate)))
            expected[url] = "\n\n".join([title, *body])
    pages_df = pages(spark, rows).select("page_id", "url", "html")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    actual = queries.page_texts(spark, str(tmp_path)).collect()
    assert {row.url: row.text for row in actual} == expected
    markup_only_rows = extract_main_text(
        pages_df, BoilerplateConfig(min_pages=999, min_article_pages=999)
    ).collect()
    assert all(row.text != expected[row.url] for row in markup_only_rows)


def test_class_and_id_heuristics_keep_article_text_and_drop_comments_of_any_length(
    spark,
):
    body = generate_text(1, 30)
    titled = f"<article><h1>Title</h1><p>{body}</p>"
    untitled = f"<article><p>{body}</p></article>"
    expected = {
        f'<div class="site sidebar-right">{untitled}<div class=sidebar>More</div></div>': [
            body
        ],
        f'<h1>Site</h1><p>Slogan<div class="sidebar-right">{titled}': ["Title", body],
        f'<main><p>Posted in News</p><article class="post comments-open"><p>{body}': [
            body
        ],
        f'<article class="post comments sponsored"><h1>Title</h1><p>{body}': [
            "Title",
            body,
        ],
        f"<h1>Title</h1><p>{body}<div class=sidebar><article>Teaser": ["Title", body],
        f"{titled}</article><article><h2>Teaser</h2></article>": ["Title", body],
    }
    div_article = f"<div class=a><h1>Title</h1>{to_html_paragraphs(body, body)}</div>"
    for teaser in (f"{titled}</article>", f"<div class=related>{titled}"):
        expected[div_article + teaser] = ["Title", body, body]
    for boilerplate in (
        f"<div class=related>{untitled}</div>",
        "<div class=site-header><h1>A</h1>B</div>",
    ):
        expected[boilerplate + to_html_paragraphs(body)] = [body]
    content_fragments = [
        '<h2 id="related-work">Kept</h2>',
        '<section id="market-share">Kept</section>',
        '<section id="discussion">Kept</section>',
        '<div class="notice">Kept</div>',
        '<pre><span class="hljs-comment">Kept</span></pre>',
        '<pre><div class="comment">Kept</div></pre>',
    ]
    expected |= {
        titled + fragment: ["Title", body, "Kept"] for fragment in content_fragments
    }
    for num_words in (10, 200, 20_000):
        comments = to_html_paragraphs(
            generate_text(2, num_words), generate_text(3, num_words)
        )
        expected[f'{untitled}<div id="discussion">{comments}'] = [body]
        expected[f"<h1>Title</h1>{untitled}<div>{comments}"] = ["Title", body]
        expected[f'{titled}<div class="commentList">{comments}'] = ["Title", body]
        expected[f"{div_article}<div>{comments}"] = ["Title", body, body]
    rows = [(page_id, None, html) for page_id, html in enumerate(expected)]
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert {
        html: actual[page_id].text.split("\n\n") for page_id, _, html in rows
    } == expected


def test_removes_boilerplate_from_single_page_using_markup(spark):
    html = """<html><head><title>Tab</title><style>p{}</style><script>x = "</p>"</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div id="cookie-bar">We use cookies</div><!-- note --><div>Loose slogan</div>
    <main><article><header><h1>Fish &amp;\n  chips</h1></header>
    <p>One <b>bo<i>ld</i><br>line&nbsp;&#x1F600;<span class="ad">Buy</span><p>Two &lt;b&gt;
    <ul><li>First<li><a href=x>Second</a></ul><div class="ad-slot">Advert</div>
    <p hidden>Unseen</p><form><label>Mail</label></form>
    <section id="comments"><article><p>Nice post</p></article></section></article>
    <aside>More</aside></main><footer>Imprint"""
    [row] = extract_main_text(pages(spark, [(1, "https://a.example", html)])).collect()
    assert row.text == "Fish & chips\n\nOne bold line 😀\n\nTwo <b>\n\nFirst\n\nSecond"
    assert row.n_chars == len(row.text)


def test_keeps_article_inside_boilerplate_like_wrapper(spark):
    body = generate_text(1, 80)
    inner_html = f'<h1>Title</h1><p>{body}</p><div class="sidebar">{generate_text(2, 9)}</div><form>Mail</form>'
    wrapped_articles = [
        f"<form>{inner_html}</form><footer>Imprint</footer>",
        f'<nav>Home</nav><div class="content-sidebar-wrap">{inner_html}',
        f'<form><div id="page-nav-wrap"><article class="comments-open">{inner_html}</article></div>',
    ]
    boilerplate_only = [
        f"<aside>{inner_html}</aside>",
        f'<div class="comments-wrap"><article>{body}</article>',
    ]
    article_with_promo = (
        f'<h1>Title</h1><p>{body}</p><div class="promo-wrap">{inner_html * 3}</div>'
    )
    expected = dict.fromkeys(
        [*wrapped_articles, article_with_promo], f"Title\n\n{body}"
    ) | dict.fromkeys(boilerplate_only, "")
    rows = [(page_id, None, html) for page_id, html in enumerate(expected)]
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert {html: actual[page_id].text for page_id, _, html in rows} == expected


def test_drops_unmarked_comments_and_teasers_outside_title_container(spark):
    body = [generate_text(1, 60), generate_text(2, 60)]
    html = (
        f"<div><div>{generate_text(3, 10)}</div><div><div><h1>Title</h1><p>Lead</p></div>"
        f"<div>{to_html_paragraphs(*body)}</div></div><div>{to_html_paragraphs(generate_text(4, 30), generate_text(5, 30))}</div>"
    )
    rows = [(1, "https://a.example", html), (2, "https://a.example", "<h1>Alone</h1>")]
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert (actual[1].text.split("\n\n"), actual[2].text) == (
        ["Title", "Lead", *body],
        "Alone",
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p <li> <![ <! <? &# x a= " </p> <b> ]]> -- ; /'.split()
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in page_blocks("".join(fragments))
    )


def test_returns_text_for_every_edge_case_row(spark):
    long_text = generate_text(1, 80_000)
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://empty.example", "", ""),
        (3, None, "<p>No address", "No address"),
        (None, "not a url", "Plain text", "Plain text"),
        (4, "http://a.example", "<div>" * 20_000 + long_text, long_text),
        *[(5, "http://b.example", generate_text(2, 50), generate_text(2, 50))] * 3,
    ]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases])).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*case[:2], case[3]) for case in cases
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_input_without_text(spark):
    actual = extract_main_text(
        pages(spark, [(1, None, None), (2, "//a.example", "<p>")])
    ).collect()
    assert [row.text for row in actual] == ["", ""]
