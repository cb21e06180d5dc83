"""Tests for article extraction from synthetic sites with deliberately malformed HTML."""

import re
from html import escape, unescape

import pytest

from rowsieve.llm.corpus import SCHEMAS, read_table
from rowsieve.llm.html_extraction import extract_main_text, extract_cohort_texts
from rowsieve.llm.queries import page_main_text
from tests.llm.support import generate_text
from tests.support import to_multiset, frame, get_physical_plan

MENU = "".join(f'<a href="/{name}">{name}</a> ' for name in ("Home", "World", "Sport"))
ABOUT = generate_text(150, seed=-1)
LEGAL = generate_text(40, seed=-2)
LAYOUTS = {
    "semantic": (
        "<header><h1>Daily Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
        "<p>By {name}</p></header>{first}<aside>{teaser}</aside>{rest}<footer>{legal}</footer></article>"
        "<section id=comments>{comments}</section></main><form><label>{legal}</label></form>"
    ),
    "named boxes": (
        '<div class="cookieBanner">{legal}</div><div class="page has-sidebar"><div class="post post-{number}">'
        '<h1>{title}</h1>{first}<div class="ad-slot">{teaser}</div>{rest}<div class=share>{menu}</div></div>'
        '<div class="sidebar">{about}</div><div class="comment-list">{comments}</div></div>'
    ),
    "meaningless names": (
        "<div class=a>{menu}</div><div class=b><div class=c><p>{about}</div><div class=d><h1>{title}</h1>"
        "<div class=e>{first}<div class=f>{legal}</div>{rest}</div></div><div class=g>{comments}</div>"
        "<div class=h><p>{teaser}</div></div>"
    ),
    "numbered names": (
        "<div class=c1>{menu}</div><div class=c2><p>{teaser}</div><div id=story-100{number}><h1>{title}</h1>"
        "<div class=c3ad7>{first}{rest}</div></div><div class=c4><p>{about}</div><div class=c5>{comments}</div>"
    ),
    "no names": (
        "<div>{menu}</div><div><p>{about}</p></div><h1>{title}</h1><div>{first}{rest}<p>{legal}</p></div>"
        "<div><h3>Elsewhere</h3><p>{teaser}</p></div><div>{legal}</div>"
    ),
    "tables": (
        "<table><tr><td colspan=2>{menu}<tr><td>{about}<td><h1>{title}</h1>{first}{rest}<tr><td>{legal}</table>"
    ),
    "rotating offers and long chatter": (
        "<div class=w><h1>Daily Site</h1><div class=v><div class=post-header><h1>{title}</h1>{name}</div>{first}"
        "<div class=o>{offer}</div>{rest}</div><div class=u><p>{chatter}</div></div>"
    ),
    "sections": (
        "<div class=x><p>{about}</div><div class=y><h1>{title}</h1><div class=part>{first}</div>"
        "<ul><li><a href=/1>{teaser}</a></ul><div class=part>{rest}</div><div class=z>{comments}</div></div>"
    ),
}


def page(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Articles are often shorter than the sidebar or comments."""
    title, *paragraphs = (
        " ".join(generate_text(size, seed=10 * page_id + size).split())
        for size in [5, 31, 22, 43, 14, 26]
    )
    paragraphs = paragraphs[: 2 + page_id % 4]
    comments = (
        f"<div class=k><div class=n>Reader {i}</div><p>{generate_text(30, 7 * page_id + i)}</div>"
        for i in range(6)
    )
    body = LAYOUTS[layout].format(
        menu=MENU,
        about=ABOUT,
        legal=LEGAL,
        number=page_id,
        name=f"Writer {page_id}",
        teaser=generate_text(12, seed=1_000 + page_id),
        offer=f"Offer {page_id // 4}",
        chatter=generate_text(150, seed=2_000 + page_id),
        comments="".join(comments),
        title=title,
        first=f"<p>{paragraphs[0]}",
        rest="".join(f"<p>{escape(text)}</p>\n" for text in paragraphs[1:]),
    )
    return f"<!DOCTYPE html><title>{title}</title><body>{body}", "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("size", [3, 12])
def test_extracts_article_from_every_layout(layout, size):
    pages, articles = zip(*(page(layout, page_id) for page_id in range(size)))
    assert extract_cohort_texts(pages) == list(articles)


@pytest.mark.parametrize(
    "part",
    [
        "<section id=discussion><p>{}</section>",
        "<section id=related-work>{}</section>",
        "<table><tr class=header><th>{}</table>",
        "<div class=notice><p>{}</div>",
    ],
)
def test_class_or_id_alone_does_not_remove_page_specific_article_text(part):
    articles = [
        [f"Title {i}", f"The story of day {i}.", f"Finding {i}"] for i in range(4)
    ]
    layout = f"<nav>{MENU}</nav><article><h1>{{}}</h1><p>{{}}{part}<div class=promo><p>{LEGAL}</div></article>"
    assert extract_cohort_texts([layout.format(*lines) for lines in articles]) == [
        "\n".join(lines) for lines in articles
    ]


def test_unlabelled_boilerplate_is_not_detected_from_single_page():
    html, article = page("no names", 0)
    assert extract_cohort_texts([html]) != [article]


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate():
    html, article = page("semantic", 3)
    versions = [html.replace("</h1><p>By", f" {i}</h1><p>By") for i in range(6)]
    assert extract_cohort_texts([html] * 5) == [article] * 5
    assert extract_cohort_texts(versions) == [
        article.replace("\n", f" {i}\n", 1) for i in range(6)
    ]


def test_duplicates_with_different_ads_retain_article_sections():
    article = "<article><h1>Title</h1><p>The long story of the day.<section><p>Its end.</section></article>"
    duplicate_pages = [f"<div class=ad>Offer {i}</div>{article}" for i in range(3)]
    assert (
        extract_cohort_texts(duplicate_pages)
        == ["Title\nThe long story of the day.\nIts end."] * 3
    )


def test_aligns_long_pages_with_unique_id_per_line():
    articles = [
        [f"page {page_id} line {line_no}" for line_no in range(20_000 - page_id)]
        for page_id in range(3)
    ]
    pages = [
        "".join(
            f"<p id=L{line_no}>{line}" for line_no, line in enumerate([LEGAL, *lines])
        )
        for lines in articles
    ]
    assert extract_cohort_texts(pages) == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F3E0;\n\t<b>c</b>d <!-- <p>x --> 1 < 2",
            "a &lt; b 🏠 cd 1 < 2",
        ),
        (
            "<P title='a>b'>one<BR>two<script>var p = '</p>';</SCRIPT ><p hidden>x<p>three<style>p{}",
            "one\ntwo\nthree",
        ),
        (
            "<article><p>See <a href=/x>it</a>.<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>",
            "See it.\na\nb\n1\n2",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        ("plain text", "plain text"),
    ],
    ids=["references", "unshown", "lists", "no article", "deep", "no markup"],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_cohort_texts([html]) == [text]


@pytest.mark.parametrize(
    "listed_hosts", [0, 16], ids=["after the shuffle", "before the shuffle"]
)
def test_large_host_is_partitioned_into_cohorts_with_one_shuffle(
    spark, monkeypatch, listed_hosts
):
    monkeypatch.setattr(
        "rowsieve.llm.html_extraction._HOSTS_PER_PARTITION", listed_hosts
    )
    rows = [
        (i, f"https://{'BIG' if i % 3 else 'big'}.test:80/{i}", *page("no names", i))
        for i in range(90)
    ]
    extracted_df = extract_main_text(
        frame(spark, [row[:3] for row in rows], SCHEMAS["pages"]), cohort_size=20
    )
    assert (
        len(re.findall(r"Exchange\nInput .*html", get_physical_plan(extracted_df))) == 1
    )
    assert to_multiset(extracted_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def test_boilerplate_frequency_is_counted_across_entire_host(spark):
    def make_row(
        page_id: int, host: str, extra_html: str, expected_suffix: str = ""
    ) -> tuple:
        body_text = " ".join(generate_text(60, seed=page_id).split())
        html = (
            f"<article><h1>Title {page_id}</h1><p>{body_text}</p>{extra_html}</article>"
        )
        return (
            page_id,
            f"https://{host}.test/{page_id}",
            html,
            f"Title {page_id}\n{body_text}{expected_suffix}",
        )

    rows = [
        make_row(page_id, "big", f"<div class=o>Offer {page_id % 30}</div>")
        for page_id in range(90)
    ]
    rows += [
        make_row(page_id, "big", "<div class=r>Printed weekly</div>")
        for page_id in range(90, 94)
    ]
    rows += [
        make_row(94, "other", "<div class=r>Printed weekly</div>", "\nPrinted weekly")
    ]
    rows += [make_row(95, "big", "<div class=s>Said once</div>", "\nSaid once")] * 3
    rows += [(*rows[-1][:2], f"{rows[-1][2]}<div class=ad>Buy now</div>", rows[-1][3])]
    rows += [
        (page_id, f"https://big.test/{page_id}", *page("no names", page_id))
        for page_id in range(96, 100)
    ]
    extracted_df = extract_main_text(
        frame(spark, [row[:3] for row in rows], SCHEMAS["pages"]), cohort_size=4
    )
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        (row[0], row[3]) for row in rows
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {line_no}" for line_no in range(20_000)]
    rows = [
        (1, None, "<p>🏠"),
        (1, None, "<p>🏠"),
        (None, "x", None),
        (2, "//h", ""),
        (3, "//h", "<p>".join(lines)),
    ]
    pages_df = frame(
        spark,
        [(*row, 7, 7, 7) for row in rows],
        f"{SCHEMAS['pages']}, host int, text int, cohort int",
    )
    expected_texts = ["🏠", "🏠", "", "", "\n".join(lines)]
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_dataset_text_matches_article_element(spark, sample_dataset):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", html, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = to_multiset(
        (row.page_id, extract_article(row.html))
        for row in read_table(spark, sample_dataset, "pages").collect()
    )
    assert (
        to_multiset(page_main_text(spark, sample_dataset).select("page_id", "text"))
        == expected
    )
