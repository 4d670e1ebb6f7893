"""Tests for wrapper inference and article extraction. All pages and comments are synthetic."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, generate_text, with_extra_columns
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    read_input_rows,
    settings,
)
from wavepool.llm.articles import find_article_blocks
from wavepool.llm.extraction import extract_main_text, infer_wrappers, parse_pages
from wavepool.llm.jobs import page_texts
from wavepool.llm.markup import read_page
from wavepool.llm.wrappers import prune_rarest_nodes, from_json, generalize

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Each layout is a (page template, comment template) pair.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><div role=dialog>{notice}</div><main><article>"
        "<header><h1>{title}</h1><p>By someone</p></header>{first}<div class='ad-slot'>{advert}</div>{rest}"
        "<footer>Filed under {advert}</footer></article><section id=comments><h2>Comments</h2>{comments}"
        "<form><p>Your reply<textarea>{advert}</textarea></form></section></main><aside><p>{teaser}</aside>",
        "<article><b>{name}</b><p>{text}</p></article>",
    ),
    "named": (
        "<form id=all><div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=cookie-bar>{notice}</div>"
        "<div class=post><h1>{title}</h1><div class=entry-content>{first}{rest}</div></div>"
        "<div class=comment-list>{comments}</div><div class=sidebar><p>{teaser}</p></div></div></form>",
        "<div id=c-{number}><span>{name}</span><p>{text}</p></div>",
    ),
    "opaque": (
        "<div class=k1>{menu}</div><div class=k2><p>{notice}</p></div><div class=k3><div class=k4><h1>{title}</h1>"
        "{first}{rest}<div class=k5>Tell your friends about this site.</div></div><div class=k6>{comments}</div>"
        "</div><div class=k7><p>{teaser}</p></div><div class=k8>{advert}</div>",
        "<div class=k9><div class=k10>{name}</div><p>{text}</p></div>",
    ),
    "bare": (
        "<div>{menu}</div><div>{advert}</div><div><h2>{title}</h2>{first}{rest}</div><div>{comments}</div>"
        "<div><p>{notice}</p></div>",
        "<div><h4>{name}</h4><p>{text}</p></div>",
    ),
    "table": (
        "<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}"
        "<tr><td>{comments}</table>",
        "<div><h4>{name}</h4><p>{text}</p></div>",
    ),
    "sections": (
        "<div class=k1>{menu}</div><div class=k2><h1>{title}</h1><section>{first}</section><section>{rest}</section>"
        "</div><ol class=k3>{comments}</ol><div class=k4>{notice}</div>",
        "<li><div>{name}</div><p>{text}</p>",
    ),
}


def generate_page(layout, page_id):
    """Return the HTML of a synthetic page and its expected article text."""
    title = generate_text(5, (layout, page_id))
    paragraphs = [
        generate_text(15 + 9 * n, (layout, page_id, n)) for n in range(1 + page_id % 5)
    ]
    page_template, comment_template = LAYOUTS[layout]
    comments = [
        {
            "number": n,
            "name": f"reader{page_id}{n}",
            "text": generate_text(45, (page_id, n)),
        }
        for n in range(page_id % 7)
    ]
    parts = {
        "title": title,
        "first": f"<p>{paragraphs[0].replace(' ', ' <a href=/x>', 1).replace('.', '</a>.', 1)}</p>",
        "rest": "".join(f"\n<p>{paragraph}" for paragraph in paragraphs[1:]),
        "menu": "<ul>"
        + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(5))
        + "</ul>",
        "notice": generate_text(120, "notice"),
        "advert": generate_text(8, ("advert", page_id)),
        "teaser": generate_text(25, ("teaser", page_id)),
        "comments": "".join(comment_template.format(**comment) for comment in comments),
    }
    return f"<title>{title}</title><body>{page_template.format(**parts)}", "\n".join(
        [title, *paragraphs]
    )


def build_wrapper(*pages):
    return reduce(generalize, (read_page(page).shape for page in pages))


def extract_article_text(page, *other_pages):
    shape, blocks = read_page(page)
    return "\n".join(
        blocks[i] for i in find_article_blocks(shape, build_wrapper(page, *other_pages))
    )


def test_mismatches_generalize_to_slots_optional_nodes_and_repeated_groups():
    pages = [
        "<h1>Books</h1><dl><dt>One<dd>Ann</dl>",
        "<h1>Books</h1><div class=sale>Now</div><dl><dt>Two<dd>Bo<dd>Cy<dt>Three<dd>Di</dl>",
    ]
    expected = "<h1>#text</h1> (<div sale>#text</div>)? <dl>(<dt>#text</dt> (<dd>#text</dd>)+)+</dl>"
    for wrapper in (build_wrapper(*pages), build_wrapper(*reversed(pages))):
        assert str(wrapper) == f"<page>{expected}</page>"
        heading = wrapper.children[0].children[0]
        term = wrapper.children[2].members()[0].children[0]
        assert (len(heading.texts), len(term.texts)) == (1, 2)
        assert (term.n_pages, term.n_seen, term.n_chars) == (2, 3, 11)


def test_pruning_removes_rarest_nodes_first():
    wrapper = build_wrapper(*(f"<only-{n}>x</only-{n}><p>{n}</p>" for n in range(50)))
    assert str(prune_rarest_nodes(wrapper, 3)) == "<page><p>#text</p></page>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_host_wrapper_extracts_article_from_every_page(layout):
    pages, articles = zip(*(generate_page(layout, page_id) for page_id in range(12)))
    for i, article in enumerate(articles):
        assert extract_article_text(pages[i], *pages[:i], *pages[i + 1 :]) == article


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_article_from_single_page_with_semantic_markup(layout):
    for page, article in (generate_page(layout, page_id) for page_id in range(12)):
        assert extract_article_text(page) == article


def test_infers_template_when_class_names_vary_per_page():
    generated = (generate_page("opaque", page_id) for page_id in range(0, 84, 7))
    pages, articles = zip(
        *(
            (page.replace("class=k", f"class=n{n}k"), text)
            for n, (page, text) in enumerate(generated)
        )
    )
    assert extract_article_text(*pages) == articles[0]


def test_excludes_rotating_notices_and_small_boxes_inside_article():
    def make_page(n):
        inserts = f"<div class=k1>Offer {n}</div><div><pre>code {n}</pre></div><p class=k2>Slogan {n % 3}</p>"
        return f"<article><h1>Title {n}</h1><p>{generate_text(30, n)}</p>{inserts}</article>"

    assert (
        extract_article_text(*map(make_page, range(12)))
        == f"Title 0\n{generate_text(30, 0)}\ncode 0"
    )


@pytest.mark.parametrize(
    "article",
    [
        "<article class='post category-social'><h2>{title}</h2>{body}</article>",
        "<article><h1>{title}</h1>{body}<section id=related-work><h2>On {title}</h2><p>{short}</p></section></article>",
        "<article><h1>{title}</h1><h2 id=side-effects>{short}</h2>{body}</article>",
        "<article><h1>{title}</h1><p>{short}</p><h2>Ingredients</h2>{body}</article>",
        "<article><h1>{title}</h1><div class=lead><p>{short}</p></div>{body}</article>",
        "<article><h1>{title}</h1>{body}<ul><li>See <a href=/x>{short}</a></li></ul></article>",
    ],
    ids=[
        "misleading class",
        "section anchor",
        "heading anchor",
        "recurring heading",
        "lead",
        "link item",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(article):
    def render_article(n):
        body = "".join(f"<p>{generate_text(40, (n, k))}</p>" for k in range(4))
        return article.format(
            title=generate_text(4, n), short=generate_text(12, (n, "short")), body=body
        )

    page_template = "<div class=menu><a href=/>Home</a></div>{}<div class=sidebar><h2>More</h2><p>{}</p></div><p>Small print"
    expected = "\n".join(
        filter(
            None, re.split("<[^>]*>", re.sub(r"</?a\b[^>]*>", "", render_article(0)))
        )
    )
    assert (
        extract_article_text(
            *(
                page_template.format(
                    render_article(n), generate_text(30, (n, "teaser"))
                )
                for n in range(12)
            )
        )
        == expected
    )


@pytest.mark.parametrize("depth", [62, 63, 400])
@pytest.mark.parametrize("layout", ["semantic", "opaque"])
def test_extracts_article_at_any_nesting_depth(layout, depth):
    pages, articles = zip(*(generate_page(layout, page_id) for page_id in range(3, 15)))
    assert (
        extract_article_text(*("<div>" * depth + page for page in pages)) == articles[0]
    )


def test_pruning_preserves_article_template_despite_huge_menu():
    menu = "".join(f"<div class=item{n}x><a href=/>Item</a></div>" for n in range(2100))
    pages = [
        f"{menu}<div><div><h1>Title {n}</h1><p>Story {n}</p><p class=k1>Notice</p></div></div>"
        for n in range(5)
    ]
    shape, blocks = read_page(pages[0])
    block_indices = find_article_blocks(
        shape, prune_rarest_nodes(build_wrapper(*pages), 2000)
    )
    assert [blocks[i] for i in block_indices] == ["Title 0", "Story 0"]


def test_extracts_sample_pages_without_semantic_tags_or_class_names(spark, sample_dir):
    def strip_semantic_markup(page):
        return re.sub(
            r"<(/?)(?:nav|article|footer|aside|header|div)\b[^>]*>", r"<\1div>", page
        )

    rows = [
        (page["page_id"], page["url"], strip_semantic_markup(page["html"]))
        for page in read_input_rows(sample_dir, "pages")
    ]
    expected = page_texts(spark, sample_dir).drop("n_chars").collect()
    assert_rows_equal(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), expected
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    duplicates = [
        f"<div>advert {n}</div><article><h1>Title</h1><p>Story</p></article>"
        for n in range(9)
    ]
    assert extract_article_text(*duplicates) == "Title\nStory"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        ("<p>a &amp; b &lt;i&gt; &#233;&#x1F600;&nbsp;\n\t c", "a & b <i> é😀 c"),
        (
            "<P>un<B>closed<BR>line<p>1 < 2</span></div> <i>end",
            "unclosed\nline\n1 < 2 end",
        ),
        (
            "<script>var t='</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<p>one <button>no</button><span hidden><span>no</span>no</span>two<svg><text>no</text></svg>!",
            "one two!",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre>e\n f",
            "T\na\nb\nc\nd\ne f",
        ),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        (
            "<p>kept<div style='display: none'>no</div><p>cut off <a href='",
            "kept\ncut off",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#0;", "\ufffd A \ufffd"),
        (
            "<div class=k1><p>one<p>two</div><div class=k2><p>six<p>ten</div>",
            "one\ntwo",
        ),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h1> <article> <td> <svg> </svg> <br> <a href=x> </a> <nav> <!-- < & one two".split()


@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_normalized_nonempty_lines(pages):
    text = extract_article_text(*pages)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_tree_aggregation_of_large_host_is_independent_of_partitioning(spark):
    page_specs = [("opaque", i) for i in range(200)] + [("bare", i) for i in range(8)]
    rows = [
        (n, f"https://{layout}.example.com/{n}", *generate_page(layout, k))
        for n, (layout, k) in enumerate(page_specs)
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows_equal(
            extract_main_text(pages),
            [(page_id, url, text) for page_id, url, _, text in rows],
        )
    first, second = (
        collect_by_id(infer_wrappers(parse_pages(pages.repartition(n))), "host")
        for n in (1, 5)
    )
    assert (
        first == second
        and from_json(first["opaque.example.com"].wrapper).n_pages == 200
    )


def test_handles_malformed_long_and_duplicate_rows(spark):
    paragraphs = [generate_text(30, seed) for seed in range(8000)]
    cases = [
        (1, None, "<p>no address", "no address"),
        (2, "not a url", "", ""),
        (None, "http://a.example/1", None, ""),
        (
            4,
            "HTTP://user@A.example:80/2",
            "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        *[(5, "http://b.example/", "<h1>Same</h1><p>story", "Same\nstory")] * 6,
    ]
    pages = with_extra_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA),
        "text",
        "host",
        "shape",
    )
    assert_rows_equal(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0


def test_extracted_text_matches_article_element_on_sample_data(spark, sample_dir):
    extracted = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page in read_input_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert extracted[page["page_id"]][1:] == (page["url"], text, len(text))


@pytest.mark.parametrize(
    "hiding", ["hidden", "HIDDEN", 'STYLE="DISPLAY: NONE"', 'aria-hidden="True"']
)
def test_excludes_hidden_text_regardless_of_attribute_case(hiding):
    page = f"<article><h1>Title</h1><p>One <span {hiding}>unseen </span>two.</p><p {hiding}>Unseen.</p></article>"
    shape, blocks = read_page(page)
    assert [blocks[i] for i in find_article_blocks(shape, shape)] == [
        "Title",
        "One two.",
    ]
