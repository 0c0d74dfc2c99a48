"""Test article extraction on synthetic websites."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns, generate_text, vocabulary
from tests.support import bag, make_df
from ticketlens.llm.html.extraction import extract_host_articles, extract_articles
from ticketlens.llm.html.wrapper import Shape, match_children

fast_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)
WORDS = vocabulary(3000)
LAYOUTS = {
    "semantic": """<!DOCTYPE html><title>{noise}</title><script>a = "</p>"</script><header><h1>Site</h1></header>
        <nav>{menu}</nav><div class="cookieBar">{noise}</div><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{noise}</div><p>Thanks for reading.</p><form>{noise}<input></form>
        <section id="comments"><article>{noise}</article></section></article></main><aside>{noise}</aside>""",
    "nameless": """<div><div>Our site<ul>{menu}</ul></div><div><h1>{title}</h1>{body}<p>Thanks for reading.</p></div>
        <div><h3>Elsewhere</h3><p>{noise}</p></div><div>All rights reserved by the owners of this site.</div></div>""",
    "flat": "<p>Welcome to our site.</p><ul>{menu}</ul><h1>{title}</h1>{body}<div>All rights reserved.</div>",
    "table in a form": """<form class="with-sidebar"><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}
        <tr><td>All rights reserved.</table></form>""",
}
shape_strategy = st.recursive(
    st.builds(Shape, st.sampled_from("ab"), st.just(())),
    lambda inner: st.builds(
        Shape, st.sampled_from("ab"), st.lists(inner, max_size=5).map(tuple)
    ),
    max_leaves=25,
)


def make_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *paragraphs = [
        generate_text(rng, WORDS, rng.randint(25, 60) if n else 5)
        for n in range(rng.randint(3, 14))
    ]
    menu = "".join(f'<li><a href="/{word}">{word}</a>' for word in rng.sample(WORDS, 5))
    body = "".join(
        f"<p>{text}</p>" if i % 4 else f"<h2>{text}</h2>"
        for i, text in enumerate(paragraphs, 1)
    )
    html = LAYOUTS[layout].format(
        title=title, body=body, menu=menu, noise=generate_text(rng, WORDS, 15)
    )
    return html, "\n".join([title, *paragraphs])


@fast_settings
@given(shape_strategy, shape_strategy)
def test_tree_matching_agrees_with_recursive_reference(left_tree, right_tree):
    @cache
    def max_match_size(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        head_size = (
            1 + max_match_size(left[0].children, right[0].children)
            if left[0].label == right[0].label
            else 0
        )
        return max(
            max_match_size(left[1:], right),
            max_match_size(left, right[1:]),
            head_size + max_match_size(left[1:], right[1:]),
        )

    assert match_children(left_tree, right_tree).size == max_match_size(
        left_tree.children, right_tree.children
    )


@pytest.mark.parametrize("count", [3, 30])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout, count):
    htmls, articles = zip(*(make_page(layout, seed) for seed in range(count)))
    assert extract_host_articles(list(htmls)) == list(articles)


def test_learns_template_from_other_pages():
    html, article = make_page("flat", 0)
    assert extract_host_articles([html]) == [
        f"Welcome to our site.\n{article}\nAll rights reserved."
    ]
    assert extract_host_articles([html, make_page("flat", 1)[0]])[0] == article


@pytest.mark.parametrize(
    ("heading", "teaser_words"), [("h3", 10), ("h3", 150), ("h1", 10)]
)
def test_single_teaser_does_not_replace_main_article(heading, teaser_words):
    rng, htmls, articles = random.Random(0), [], []
    for _ in range(3):
        title, body, teaser_title, teaser = (
            generate_text(rng, WORDS, num_words)
            for num_words in (5, 200, 5, teaser_words)
        )
        teaser = f"<article><{heading}>{teaser_title}</{heading}><p>{teaser}</article>"
        htmls.append(f"<div><h1>{title}</h1><p>{body}</div>{teaser}")
        articles.append(f"{title}\n{body}")
    assert extract_host_articles(htmls) == articles


def test_duplicate_articles_are_not_treated_as_boilerplate():
    article_html = (
        "<h1>Title</h1><p>One long paragraph of the story.<p>And one more of them."
    )
    text = "Title\nOne long paragraph of the story.\nAnd one more of them."
    assert (
        extract_host_articles(
            [f"<nav>{n}</nav><div>{article_html}</div>" for n in range(5)]
        )
        == [text] * 5
    )
    assert extract_host_articles(
        [f"<article>{article_html}<p>{n}</article>" for n in range(5)]
    ) == [f"{text}\n{n}" for n in range(5)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;lt; <b>b</b>c\n\t&#233;&#x1FAB2;&nbsp;d </p>",
            "a &lt; bc é\N{BEETLE} d",
        ),
        (
            "<article><p><b>one<br><p>two<p>two<ul><li>x<li>y</ul>end</article>out",
            "one\ntwo\ntwo\nx\ny\nend",
        ),
        (
            "<p>a<!-- b --><span hidden>c</span><style>d</style><button><div>e</div></button> f</i>",
            "a f",
        ),
        ("<article><p><a href=x>only a link</a></article>", "only a link"),
        (
            "<form><article class=tag-social>the story</article><aside><article>teaser</aside></form>",
            "the story",
        ),
        (
            "<p>short<div id=comments><article>a much longer comment</article></div>",
            "short",
        ),
        (
            "<div class=x1><p>a rather long word from us</div><div class=story><p>the story</div>",
            "the story",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ('<p>cut <a href="/o', "cut"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>x</div><h2>y</h2>" * 20_000, "\n".join(["x", "y"] * 20_000)),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(13),
)
def test_extracts_text_blocks_from_single_page(html, text):
    assert extract_host_articles([html]) == [text]


@fast_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    f"<{slash}{tag}>"
                    for tag in "p div li td h1 h2 a b article nav svg body".split()
                    for slash in ("", "/")
                ]
                + [
                    "<",
                    "<!",
                    "<![x",
                    "<!--",
                    "&#",
                    "x",
                    "y z",
                    "<p/>",
                    "<p class>",
                    "<div>" * 120,
                ]
            ),
            max_size=20,
        ).map("".join),
        max_size=3,
    )
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_lines(htmls):
    for text in filter(None, extract_host_articles(htmls)):
        assert all(line and line == " ".join(line.split()) for line in text.split("\n"))


def test_splits_large_host_and_preserves_edge_case_rows(spark, many_partitions):
    rows = [
        (n, f"https://Big.example.org:80/{n}", *make_page("nameless", n))
        for n in range(150)
    ]
    rows += [
        (n, f"http://small.example.org/{n}", *make_page("flat", n))
        for n in range(200, 203)
    ]
    rows += [
        rows[-1],
        (None, None, "<p>no address", "no address"),
        (300, "", None, ""),
        (300, "::", "", ""),
    ]
    pages = make_df(
        spark, [row[:3] for row in rows], "page_id bigint, url string, html string"
    )
    articles = extract_articles(
        add_conflicting_columns(pages).selectExpr("*", "1 AS text", "2 AS host"),
        group_bytes=100_000,
    )
    assert bag(articles) == bag((page_id, url, text) for page_id, url, _, text in rows)


def extract_articles_by_host(
    spark, sites: dict[str, list[str]], partitions: int = 4, **options
) -> dict[str, list[str]]:
    rows = [
        (n, host, html) for host, htmls in sites.items() for n, html in enumerate(htmls)
    ]
    pages = make_df(spark, rows, "page_id bigint, url string, html string").repartition(
        partitions
    )
    articles = sorted(extract_articles(pages, **options).collect())
    return {host: [row.text for row in articles if row.url == host] for host in sites}


def test_detects_template_despite_large_and_duplicate_pages(spark):
    htmls, articles = map(list, zip(*(make_page("flat", seed) for seed in range(6))))
    large_pages = [f"{html}<!--{'x' * (1 << 20)}-->" for html in htmls]
    sites = {
        "large.example": large_pages,
        "copied.example": htmls + large_pages[:1] * 12,
    }
    assert extract_articles_by_host(spark, sites) == {
        "large.example": articles,
        "copied.example": articles + articles[:1] * 12,
    }


@pytest.mark.parametrize(("partitions", "group_bytes"), [(1, 1 << 20), (7, 1)])
def test_extracted_text_is_independent_of_partitioning(
    spark, many_partitions, partitions, group_bytes
):
    rng = random.Random(0)
    fragments = [
        f"<{slash}{tag}>"
        for tag in "p div div h1 a article".split()
        for slash in ("", "/")
    ] + ["x", "y z"] * 2
    sites = {
        f"{n}.example": [make_page(layout, seed)[0] for seed in range(4)]
        for n, layout in enumerate(LAYOUTS)
    }
    sites["mixed.example"] = [
        make_page(layout, seed)[0] for layout in LAYOUTS for seed in range(5)
    ]
    sites["deep.example"] = ["<div>" * 5000 + "deep", ""]
    for n in range(60):
        sites[f"jumbled{n}.example"] = [
            "".join(rng.choices(fragments, k=14)) for _ in range(2 + n % 9)
        ]
    expected = {host: extract_host_articles(htmls) for host, htmls in sites.items()}
    assert (
        extract_articles_by_host(spark, sites, partitions, group_bytes=group_bytes)
        == expected
    )
