"""Tests for template inference and main text extraction. All pages and hosts are synthetic."""

import html
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm.markup import CLOSE, TEXT, tokenize
from keyfold.llm.queries import page_main_text, read_table
from keyfold.llm.templates import infer_templates, extract_main_text
from tests.llm.support import LONG_TEXT, frame, prose, with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def article(n):
    """Return the headline and paragraphs of page `n`. Page 0 is very short, and every third page shares a quote."""
    paragraphs = [prose((n, k), 60 if n else 1) for k in range(1 + n % 4)]
    return [f"Headline {n}", *paragraphs, *["A much quoted line."] * (n % 3 == 1)]


def make_non_semantic_page(n):
    """Build a page whose tags and class names do not distinguish content from boilerplate."""
    headline, *paragraphs = article(n)
    comments = "".join(
        f"<div class=f><h4>reader {k} wrote</h4><p>{prose((k, n, 1), 50)}</div>"
        for k in range(n % 5)
    )
    return f"""<body><div class=a><a href=/>Home</a> <a href=/{n}>Page {n}</a></div>
        <div class=b>{prose("terms of use", 300)}</div><div class=c>{prose((n, "offer"), 12)}</div>
        <div class=d><h1>{headline}</h1><div class=e>{"".join(f"<p>{text}</p>" for text in paragraphs)}
        <p>Tell your friends about us.</p>{"<div class=g>Members read on.</div>" * (n % 2)}</div></div>
        <div class=h>{comments}</div><div class=i>Served in {n} ms</div></body>"""


def collect_extracted_texts(spark, rows):
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(frame(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
    ]


def test_inferred_template_separates_article_from_boilerplate(spark):
    layouts = {
        "plain": str,
        "in-a-form": lambda page: page.replace("<body>", "<form>"),
        "in-main": lambda page: page.replace("<body>", "<main>"),
        "nameless": lambda page: re.sub(" class=[a-eh-i]", "", page),
    }
    pages = [
        (host, n, transform(make_non_semantic_page(n)))
        for host, transform in layouts.items()
        for n in range(20)
    ]
    rows = [
        (k, f"https://{host.upper() if n % 2 else host}/{n}?x=/y", page)
        for k, (host, n, page) in enumerate(pages)
    ]
    assert collect_extracted_texts(spark, rows) == [
        "\n".join(article(n)) for _, n, _ in pages
    ]


def test_equivalence_classes_nest_and_require_consistent_order(spark):
    def make_page(n):
        pair = ["<div class=x>left</div>", "<div class=y>right</div>"][
            :: 1 if n < 4 else -1
        ] * (n % 2)
        items = "".join(f"<li>{prose((n, k), 5)}</li>" for k in range(1 + n % 3))
        return f"<div><p>{prose(n, 20)}</p>{f'<ul>{items}</ul>' * (n > 1)}</div>{''.join(pair)}"

    (template,) = collect_dicts(
        infer_templates(
            frame(
                spark,
                [(n, "//a.example", make_page(n)) for n in range(9)],
                PAGES_SCHEMA,
            )
        )
    )
    children = {
        eq_class["parent"]: eq_class["vector"] for eq_class in template["classes"]
    }
    assert (
        len(template["classes"]) == 3
        and children[children[children[None]]] not in children
    )
    assert not any(eq_class["texts"] for eq_class in template["classes"])


def test_single_pages_fall_back_to_markup_heuristics(spark):
    cases = {
        """<header><h1>Site</h1></header><nav>Menu</nav><div id="cookie-bar">We bake.</div>
           <main><article><header><h1>A &amp;amp; B&#33;</h1></header><p>One\n <b>bo</b>ld&nbsp; <a>link</a><br>two
           <span class="ad">Buy <span>it</span> now</span><div class="share-box">Share</div><form>Mail<input></form>
           <script>var p = "</article>";</script><!-- <p>no</p> --><p hidden>no<p title="a > b">1 < 2<aside>See</aside>
           <ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><ul><li>x<li>y</ul><table><tr><td>c<td>d</table>
           <section class=comments><article>First!</article></section></article></main><footer>Legal</footer>""": "A &amp; B!\nOne bold link\ntwo\n1 < 2\nx\ny\nc\nd",
        f"<form><div class=sidebar-layout><h1>T</h1><p>{LONG_TEXT}</div><div class=sidebar>s</div></form>": f"T\n{LONG_TEXT}",
        "<nav>Menu</nav><div class=ad>Buy</div><article></article><footer>Legal</footer>": "",
        "<div><h2>T</h2><div class=b><div>one</div><div>and two</div></div></div><div>x</div>": "T\none\nand two",
        "<main><h1>T</h1><div>lead</div><section>the first</section><section>next</section><div class=z>x</div></main>": "T\nlead\nthe first\nnext",
        "<div>" * 5000 + "deep": "deep",
        "just text</div><p>cut <a href='": "just text\ncut",
        "": "",
        None: "",
    }
    assert collect_extracted_texts(
        spark, [(n, None, page) for n, page in enumerate(cases)]
    ) == list(cases.values())


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    page = "<div class=ad>Offer {}</div><article><h1>Title</h1><p>Body</p></article>"
    rows = [(None, "http://a.example", page.format(n // 2)) for n in range(8)]
    pages_df = with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)).selectExpr(
        "*", "'old' AS text"
    )
    assert (
        collect_sorted_tuples(extract_main_text(pages_df), "host", "text")
        == [("mine", "Title\nBody")] * 8
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "div",
                "li",
                "a",
                "svg",
                " hidden",
                "=",
                '"',
                "<!--",
                "&",
            ]
        )
    )
)
def test_tokenizer_balances_tags_for_arbitrary_markup(fragments):
    page, open_tags = tokenize("".join(fragments)), []
    for key, kind in zip(page.keys, page.kinds):
        if kind == CLOSE:
            assert open_tags.pop() == ~key
        elif kind != TEXT:
            open_tags.append(key)
    assert not open_tags


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_expected_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_tuples(
        read_table(spark, sample.folder, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, text := extract_expected_text(page), len(text))
        for page_id, page in pages
    ]
    assert (
        collect_sorted_tuples(
            page_main_text(spark, sample.folder), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_extracted_texts(spark, []) == []
