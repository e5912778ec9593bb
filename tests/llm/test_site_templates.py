"""All pages here are made up for the tests, and some are malformed on purpose."""

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm.html_blocks import parse_page
from wardlens.llm.main_text import (
    select_main_content,
    estimate_core_content,
    subtree_sums,
    weights_without_template,
)
from wardlens.llm.queries import page_texts
from wardlens.llm.site_templates import TemplateRule, extract_text, find_templates

FREQUENCY_ONLY_RULE = TemplateRule(use_markup=False)

SINGLE_PAGE_CASES = {
    "<title>T</title><script>a='</p>'</script><style>p{}</style><p>One<!-- <p>no --> two": "One two",
    "<nav>Menu</nav><article><h1>A &amp;\n B</h1><p><b>x<br><p>y&#33;&nbsp; z</article>": (
        "A & B\nx\ny! z"
    ),
    "<p>Teaser<main><p>Lead<article><header><h1>H</h1></header>Body<footer>By</footer></article>": (
        "H\nBody"
    ),
    '<p>a<span class="ad">Buy</span>b<i>c</i></p><div id=comments><article>No</article></div>': "abc",
    "<header>Site</header><aside>Side</aside><form>Name<input></form><p hidden>x<p>Text": "Text",
    '<ul><li><a href="/a>b">One</a><li><a>Two</a></ul><p>See <a>this</a> page.': "See this page.",
    "<ul><li class=ad>Buy<li>One<li>Two<ul><li>Inner</ul></ul>": "One\nTwo\nInner",
    "<DIV class='has-sidebar'>1 < 2 &lt;b&gt;</b></div></div><div class=cookie-notice>OK": "1 < 2 <b>",
    "<div>" * 20_000 + "Deep &#" + "9" * 5_000 + "; <a href='": "Deep �",
    "<p>" + "long " * 200_000: " ".join(["long"] * 200_000),
    "<form><nav>Menu</nav><article><p>Story</p></article>Search</form><p>By the owner": "Story",
    "<form><nav>Menu</nav><div>"
    + "Story " * 50
    + "</div></form>": " ".join(["Story"] * 50),
    '<div class="content-sidebar-wrap"><main><article>Story</article></main><aside>Side': "Story",
    "<div class=sidebar-left><main>Story</main><p>A longer list of other things": "Story",
    "<nav><a>Home</a><article>A menu that is never closed</article>": "A menu that is never closed",
    '<article class="post comments-open">Story</article><div class=comment-list>First!': "Story",
    "<article><h2 id=related-work>A</h2><section id=market-share>B</section><h2 id=menu>C": "A\nB\nC",
    "<main><p>Story</main><div><article>A teaser that is longer</article></div>": "Story",
    "<main><p>A story of some length.</p><article>Teaser</article></main>": "A story of some length.",
    "<aside><article>A teaser that is much longer</article></aside><article>Hi</article>": "Hi",
    "<article><h1>H</h1><p>Story</p><article><p>A long reader comment</article></article>": "H\nStory",
    "<article><h2>H</h2><article><p>Story</article></article>": "H\nStory",
    "<p>We value your privacy very much.<article><h1>H</h1>Hi</article>": "H\nHi",
    "<p>Hi <span itemprop=articleBody>The story</span>": "The story",
    "<nav>Menu</nav><div class=ad>An advert</div><article></article><footer>End</footer>": "",
}


def texts(spark, pages, rule=TemplateRule()):
    return dict(
        rows(
            extract_text(make_df(spark, pages, PAGES_SCHEMA), rule).select(
                "page_id", "text"
            )
        )
    )


def make_site_pages(host, first_id, template):
    return [
        (page_id, f"https://{host}/{page_id}", template.format(page_id))
        for page_id in range(first_id, first_id + 8)
    ]


def test_removes_markup_and_boilerplate(spark):
    extracted = texts(
        spark, [(page_id, None, html) for page_id, html in enumerate(SINGLE_PAGE_CASES)]
    )
    assert extracted == dict(enumerate(SINGLE_PAGE_CASES.values()))


def test_removes_repeated_content_only_on_host_where_it_repeats(spark):
    banner = "<div><p>Welcome to our shop.</p><p>Open daily.</p></div>"
    shop_pages = make_site_pages(
        "Shop.example:8080", 0, banner + "<div>Loose slogan.<p>Item {}.</p></div>"
    )
    news_pages = make_site_pages(
        "news.example",
        10,
        "<article><p>Story {}.</p><p>Support us today.</p></article>",
    )
    extracted = texts(
        spark, [*shop_pages, *news_pages, (20, "http://other.example/", banner)]
    )
    assert [extracted[page_id] for page_id in (3, 13, 20)] == [
        "Item 3.",
        "Story 13.",
        "Welcome to our shop.\nOpen daily.",
    ]


def test_removes_template_blocks_with_varying_text_and_no_markup_hints(spark):
    story = "Story {0} goes on" + " and on" * 40
    layout = (
        "<div class=k1><a>Link {0}</a></div><div class=legal>"
        + "The same terms. " * 60
        + "</div>"
        "<div class=x>Buy {0}</div><div id=entry-{0}><div class=t><h1>Title {0}</h1></div>"
        f"<div class=b><p>{story}</p><div class=s><a>Tell {{0}} friends</a> now</div><p>End {{0}}"
        "</div></div><div class=talk><p>Reader {0} says no.</p></div>"
    )
    pages = [
        *make_site_pages("many.example", 0, layout),
        *make_site_pages("few.example", 10, layout)[:2],
    ]
    for rule in (TemplateRule(), FREQUENCY_ONLY_RULE):
        extracted = texts(spark, pages, rule)
        assert extracted[3] == f"Title 3\n{story.format(3)}\nEnd 3"
        assert "Buy 10" in extracted[10] and story.format(10) in extracted[10]


def test_rare_layout_keeps_article_in_usual_teaser_position(spark):
    teaser = "<div class=more><article><p>Other story {0}.</p></article></div>"
    typical_pages = make_site_pages(
        "a.example", 0, "<main><p>Story {0}.</p></main>" + teaser
    )
    extracted = texts(
        spark, [*typical_pages, make_site_pages("a.example", 8, teaser)[0]]
    )
    assert (extracted[0], extracted[8]) == ("Story 0.", "Other story 8.")


def test_templates_match_reference_counts_per_host(spark):
    rng = random.Random(8)
    pages = []
    block_counts = Counter()
    pages_per_host = Counter()
    for page_id in range(400):
        host = f"h{int(rng.expovariate(0.4))}"
        block_texts = {
            name: rng.choice(["Fixed", page_id])
            for name in "abcdef"
            if rng.random() < 0.4
        }
        blocks = {
            name: f"<div class={name}>{name} {text}</div>"
            for name, text in block_texts.items()
        }
        html = f"<article>Story {page_id}</article>{''.join(blocks.values())}"
        pages.append((page_id, f"//{host}/", html))
        pages_per_host[host] += 1
        block_counts.update((host, block) for block in blocks.values())

    def filter_frequent(counts):
        return {
            key: n
            for key, n in counts.items()
            if n >= max(5, pages_per_host[key[0]] / 4)
        }

    node_by_block = {block: parse_page(block).nodes[1] for _, block in block_counts}
    static_blocks = filter_frequent(block_counts)
    dynamic_blocks = (
        key for key in block_counts.elements() if key not in static_blocks
    )
    path_counts = Counter(
        (host, node_by_block[block].place) for host, block in dynamic_blocks
    )
    expected = {
        (host, node_by_block[block].content, n, "content")
        for (host, block), n in static_blocks.items()
    }
    expected |= {(*key, n, "beside") for key, n in filter_frequent(path_counts).items()}
    assert static_blocks and len(filter_frequent(path_counts)) < len(path_counts)
    assert row_multiset(find_templates(make_df(spark, pages, PAGES_SCHEMA))) == Counter(
        expected
    )


def test_keeps_articles_with_mirrored_content_or_shared_quotations(spark):
    mirror_pages = make_site_pages(
        "a.example", 0, "<div class=ad>Advert {}</div><p>The only story.</p>"
    )
    quoting_pages = make_site_pages(
        "b.example", 10, "<article><p>A famous line.</p><p>Essay {}.</p></article>"
    )
    extracted = texts(
        spark,
        [
            *mirror_pages,
            *quoting_pages,
            *make_site_pages("b.example", 20, "<article>Note {}."),
        ],
    )
    assert (extracted[0], extracted[10]) == (
        "The only story.",
        "A famous line.\nEssay 10.",
    )


def test_returns_one_row_per_page_for_edge_case_and_empty_input(spark):
    pages = [
        (1, "no url", None),
        (2, "", ""),
        (None, None, "é😀"),
        *[(3, "http://a/", "<p>x")] * 2,
    ]
    result_df = extract_text(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA))
    )
    expected = [(1, "no url", "", 0), (2, "", "", 0), (None, None, "é😀", 2)]
    assert row_multiset(result_df.select(*result_df.columns[:4])) == Counter(
        expected + [(3, "http://a/", "x", 1)] * 2
    )
    assert extract_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()


TAGS = "p div b a li ul td table br nav article script button svg".split()
HTML_FRAGMENTS = [
    tag_format.format(tag) for tag in TAGS for tag_format in ("<{}>", "</{}>", "<{}/>")
]


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "x", " ", "<", "<!--", '<a b="', "&"]),
        max_size=40,
    )
)
def test_malformed_html_parses_to_tree_with_text_leaves(fragments):
    nodes, leaves = parse_page("".join(fragments))
    weights = weights_without_template(nodes)
    assert [i for i, weight in enumerate(weights) if weight > 0] == list(leaves)
    assert all(
        node.parent < i and node.parent not in leaves
        for i, node in enumerate(nodes)
        if i
    )
    assert all(subtree_sums(nodes, weights))
    selection = select_main_content(nodes, weights)
    for core_weight, selected_weight, weight in zip(
        estimate_core_content(nodes, selection), selection.weights, weights
    ):
        assert 0 <= core_weight <= selected_weight <= weight


def extract_articles(pages_df):
    articles = {}
    for page_id, html in rows(pages_df.select("page_id", "html")):
        parts = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        articles[page_id] = "\n".join(
            filter(None, (" ".join(unescape(p).split()) for p in parts))
        )
    return articles


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_extracts_articles_from_sample_pages(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet"))
    assert dict(rows(page_texts(spark, data_dir).select("page_id", "text"))) == expected


@pytest.mark.parametrize(
    "rule", [TemplateRule(), FREQUENCY_ONLY_RULE], ids=["with markup", "without"]
)
def test_frequency_counts_remove_all_boilerplate_on_large_hosts(
    spark, large_data, rule
):
    pages_df = spark.read.parquet(f"{large_data}/pages.parquet")
    result_rows = extract_text(pages_df, rule).collect()
    assert {row.page_id: row.text for row in result_rows} == extract_articles(pages_df)
    assert all(
        row.n_template_blocks >= 3 and row.n_markup_blocks == 0 for row in result_rows
    )
