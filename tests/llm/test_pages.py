"""Tests for main text extraction and URL classification. All sites and pages are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from chalkline.llm import urls
from chalkline.llm.dom import Page
from chalkline.llm.style_tree import extract_main_text
from chalkline.llm.tables import SCHEMAS, read_table
from tests.helpers import create_df, to_sorted_tuples
from tests.llm.corpus import collect_sorted_by_id, generate_prose


def make_pages_df(spark, rows):
    return create_df(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["pages"]
    ).repartition(3, "page_id")


def make_unmarked_page(seed):
    """Return (HTML, main text) for a page whose boilerplate is detectable only from other pages on its site."""
    paragraphs = [generate_prose(10 * seed + n, 25) for n in range(1 + seed % 4)] + [
        "Thanks for reading."
    ]
    body = (
        "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        + "<table><tr><th>Total<td>12</table>"
    )
    footer = f"<div><div>{generate_prose(-2, 90)} Visitor {1000 + seed}</div><div>{generate_prose(seed, 2)}</div></div>"
    return (
        f"<div>{generate_prose(-1, 20)}</div><div><div>{body}</div>{footer}</div>",
        " ".join([*paragraphs, "Total 12"]),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_removes_site_boilerplate_without_markup_hints(spark):
    site_pages = [make_unmarked_page(seed) for seed in [*range(3, 23), *[3] * 40]]
    rows = [
        (f"https://News.example/{n}", markup)
        for n, (markup, _) in enumerate(site_pages)
    ]
    *site_texts, standalone_text = collect_sorted_by_id(
        extract_main_text(
            make_pages_df(spark, [*rows, ("x://other/", site_pages[0][0])])
        ),
        "text",
        "page_id",
    )
    assert site_texts == [text for _, text in site_pages]
    assert (
        generate_prose(-1, 20) in standalone_text
        and site_pages[0][1] in standalone_text
    )


def test_extraction_handles_standalone_pages_edge_cases_and_column_name_collisions(
    spark,
):
    boilerplate = (
        "<header>Site</header><nav>Home</nav><aside>More</aside><div class='cookie-notice'>Accept</div>"
        "<form><label>Name</label><input value='>'></form><div id=comments><article>First!</article></div>"
        "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><p hidden>Secret<footer>Legal</footer>"
    )
    cases = {
        f"<div class='has-sidebar'><h1>Title</h1><p>Body <a href=x>link</a>.</div>{boilerplate}": "Title Body link.",
        "Out<article><h1>A &amp;\n B</h1><p><b>c&#233;<br>d<p>e<i>f</i><div class=ad>Buy</div>g": "A & B cé d ef g",
        "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></main>": "a b c d e",
        "<title>T</title><style>p{}</style><script>s = '</p>'</script><!-- <p>no -->1 < 2 &lt;p&gt;": "1 < 2 <p>",
        f"<form><div class=sidebarLayout><div><p>Wrapped</div>{boilerplate}</div></form>": "Wrapped",
        f"<div class=commentary>Short but all that matters</div><div id=commentList>{boilerplate * 50}</div>": (
            "Short but all that matters"
        ),
        "<P>cut off <a href='": "cut off",
        "<div>" * 3000 + "deep": "deep",
        "<p>" + "word " * 200_000: " ".join(["word"] * 200_000),
        boilerplate: "",
        "": "",
        None: "",
    }
    rows = [
        (None if n % 2 else f"x://{n}/", markup) for n, markup in enumerate(cases)
    ] * 2
    extracted_df = extract_main_text(
        make_pages_df(spark, rows).withColumns(
            dict.fromkeys(["host", "layout", "text"], lit("mine"))
        )
    )
    assert (
        collect_sorted_by_id(extracted_df, "text", "page_id")
        == list(cases.values()) * 2
    )
    assert extracted_df.columns == ["page_id", "url", "host", "layout", "text"]


def test_extracts_full_articles_from_sample_pages(spark, medium_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages_df = read_table(spark, medium_dir, "pages")
    assert collect_sorted_by_id(extract_main_text(pages_df), "text", "page_id") == [
        *map(extract_article_text, collect_sorted_by_id(pages_df, "html", "page_id"))
    ]


@pytest.mark.parametrize(
    "scrap", ["<a ", "<a b='", "<!--", "<script>", "</p>", "<", "&", "<p><b>"]
)
def test_parses_pathological_markup_in_linear_time(scrap):
    assert len(Page(scrap * 100_000).nodes) == 1


URL_RULES = [
    ("block", "Bad.example", "/"),
    ("allow", "bad.example", "/fine"),
    ("allow", "good.example", ""),
    ("block", "tie.example", "/"),
    ("allow", "tie.example", "/"),
    ("block", None, "/"),
]


def make_canonical_link_head(target):
    return f"<head><LINK href='{target}' rel=\"canonical\"></head>"


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        (
            "http://sub.BAD.example/x",
            make_canonical_link_head("//mirror.example/x/"),
            "bad.example/",
            "block",
        ),
        ("https://www.mirror.example:443/x?utm_source=a#top", None, None, "block"),
        ("http://mirror.example/x?page=2", None, None, "allow"),
        (
            "http://mirror.example/a/b/c",
            make_canonical_link_head("../../x"),
            None,
            "block",
        ),
        ("http://mirror.example/a/b/d", make_canonical_link_head("c"), None, "block"),
        ("http://hop.example/0", None, None, "block"),
        (
            "http://jump.example/",
            '<meta http-equiv=refresh content="0; URL=http://bad.example/gone">',
            None,
            "block",
        ),
        (
            "http://good.example/",
            make_canonical_link_head("http://bad.example/gone"),
            "good.example",
            "allow",
        ),
        (
            "http://bad.example/fine/1",
            make_canonical_link_head("/x"),
            "bad.example/fine",
            "allow",
        ),
        (
            "http://quote.example/",
            f"<!-- {make_canonical_link_head('http://bad.example/')} -->",
            None,
            "allow",
        ),
        ("http://notbad.example/", make_canonical_link_head("#self"), None, "allow"),
        ("http://tie.example/", "", "tie.example/", "allow"),
        (
            "bad.example/x",
            make_canonical_link_head("http://bad.example/"),
            None,
            "allow",
        ),
        (None, make_canonical_link_head("http://bad.example/"), None, "allow"),
    ] * 2
    redirect_chain = [(f"http://hop.example/{n}", f"/{n + 1}") for n in range(6)]
    redirects_df = create_df(
        spark,
        [*redirect_chain, ("http://hop.example/6", "http://mirror.example/x")],
        "url string, target string",
    )
    pages_df = make_pages_df(spark, [case[:2] for case in cases]).withColumn(
        "verdict", lit("mine")
    )
    classified_df = urls.classify_urls(
        pages_df, create_df(spark, URL_RULES * 2, urls.RULE_SCHEMA), redirects_df
    )
    assert to_sorted_tuples(classified_df, ["page_id", "rule", "verdict"]) == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]
    assert collect_sorted_by_id(classified_df, "blocked_alias", "page_id")[:3] == [
        None,
        cases[0][0],
        None,
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_blocked_redirector_blocks_all_targets_with_salted_joins(spark):
    targets = [f"http://site{n}.example/" for n in range(1000)]
    redirect_rows = [
        (f"http://bad.example/out?to={n}", target)
        for n, target in enumerate(targets[:900])
    ]
    rules_df = create_df(spark, URL_RULES, urls.RULE_SCHEMA)
    redirects_df = create_df(spark, redirect_rows, "url string, target string")
    classified_df = urls.classify_urls(
        make_pages_df(spark, [(target, "") for target in targets]),
        rules_df,
        redirects_df,
    )
    assert (
        collect_sorted_by_id(classified_df, "verdict", "page_id")
        == ["block"] * 900 + ["allow"] * 100
    )


def test_unknown_verdict_raises(spark):
    with pytest.raises(ValueError, match="verdict"):
        urls.classify_urls(
            make_pages_df(spark, []),
            create_df(spark, [("maybe", "org", "/")], urls.RULE_SCHEMA),
        )
