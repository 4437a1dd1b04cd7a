import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmatlas.llm.main_text import (
    STOP_WORDS,
    BlockRules,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import as_dicts

# All pages are synthetic.
FIRST_PARAGRAPH = (
    "The river rose in the night and it was clear to the town that the bridge would not hold. "
    * 3
).strip()
SECOND_PARAGRAPH = (
    "In the morning the mayor went to the bank and looked at what was left of the old mill. "
    * 3
).strip()
KEYWORDS = "cheap flights hotels rental cars insurance loans casino bonus crypto wallet tickets vouchers"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"{NAV_LINKS_HTML}<p>{FIRST_PARAGRAPH}<p>It held.<p>{SECOND_PARAGRAPH}</p>{NAV_LINKS_HTML}",
            [FIRST_PARAGRAPH, "It held.", SECOND_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}<div><p>{FIRST_PARAGRAPH}</div>",
            [FIRST_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<h2>Flood</h2><div>{FIRST_PARAGRAPH}</div><div>Back to top</div>{NAV_LINKS_HTML}",
            ["Flood", FIRST_PARAGRAPH],
        ),
        (
            f"<div><div>{FIRST_PARAGRAPH}</div><div>The end.</div></div><div>Contact us</div>",
            [FIRST_PARAGRAPH, "The end."],
        ),
        (f"<div>{KEYWORDS}</div><div>{FIRST_PARAGRAPH}</div>", [FIRST_PARAGRAPH]),
        (
            f'<p>{FIRST_PARAGRAPH}<p><a href="/more">{SECOND_PARAGRAPH}</a>',
            [FIRST_PARAGRAPH],
        ),
        (f"{NAV_LINKS_HTML}<p>Only this.</p>", ["Only this."]),
        (NAV_LINKS_HTML, []),
    ],
)
def test_classifies_blocks_by_density_and_neighbours_without_markup_hints(html, blocks):
    assert extract_page_text(html).splitlines() == blocks


def test_keeps_atypical_article_blocks_and_removes_boilerplate():
    html = f"""<html><head><title>Flood</title><style>p {{margin: 0}}</style><script>write("</p><p>no")</script>
        <body class="has-sidebar"><header><h1>Daily Paper</h1></header><nav>{NAV_LINKS_HTML}</nav><div>{SECOND_PARAGRAPH} Accept?</div>
        <form><main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{SECOND_PARAGRAPH}</div>
        <p>{KEYWORDS}</p><p hidden>Secret</p><p>Yes. <button>Share</button></p>
        <div><h3>Read next</h3>{NAV_LINKS_HTML}</div><footer>{SECOND_PARAGRAPH}</footer></article>
        <section id="readerComments"><article><p>{SECOND_PARAGRAPH}</article></section></main></form>
        <aside>{SECOND_PARAGRAPH}</aside><!-- <p>{SECOND_PARAGRAPH}</p> --><footer>&copy; Daily Paper"""
    assert extract_page_text(html).splitlines() == [
        "Flood",
        FIRST_PARAGRAPH,
        KEYWORDS,
        "Yes.",
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f'<h1>Paper</h1><article class="post category-social"><p>{FIRST_PARAGRAPH}</article>',
            [FIRST_PARAGRAPH],
        ),
        (
            f'<article><p>{FIRST_PARAGRAPH}<section id="social-impact"><h2>Cost</h2><p>{SECOND_PARAGRAPH}</section>',
            [FIRST_PARAGRAPH, "Cost", SECOND_PARAGRAPH],
        ),
        (
            f'<article><p>{FIRST_PARAGRAPH}<h2 id="related-work">Others</h2><p>{SECOND_PARAGRAPH}',
            [FIRST_PARAGRAPH, "Others", SECOND_PARAGRAPH],
        ),
        (
            f'<article><p>{FIRST_PARAGRAPH}<div class="social-icons">Follow us</div><p>{SECOND_PARAGRAPH}',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH}</article><article><p>{SECOND_PARAGRAPH} I agree.</article>",
            [FIRST_PARAGRAPH],
        ),
        (
            f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<article><p>{SECOND_PARAGRAPH}</article></article>",
            ["Flood", FIRST_PARAGRAPH],
        ),
        (
            f"<main><p>{FIRST_PARAGRAPH}<div>{KEYWORDS}</div><p>{KEYWORDS}<p>{SECOND_PARAGRAPH}</main>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f'<div id="main"><header>Daily Paper</header><p>{FIRST_PARAGRAPH}</div>',
            [FIRST_PARAGRAPH],
        ),
        (
            f'<div class="post"><header>Flood</header><p>{FIRST_PARAGRAPH}</div>',
            ["Flood", FIRST_PARAGRAPH],
        ),
    ],
)
def test_treats_class_and_id_as_hints_and_extracts_only_the_primary_article(
    html, blocks
):
    assert extract_page_text(html).splitlines() == blocks


def test_block_rules_apply_inside_article_element():
    html = f'<article><p>{FIRST_PARAGRAPH}<div>{KEYWORDS}</div><p><a href="/more">{SECOND_PARAGRAPH}</a><p>{FIRST_PARAGRAPH}'
    assert extract_page_text(html).splitlines() == [FIRST_PARAGRAPH, FIRST_PARAGRAPH]
    assert KEYWORDS in extract_page_text(html, BlockRules(some_stop_words=0))
    assert KEYWORDS in extract_page_text(html, BlockRules(short=99))
    assert SECOND_PARAGRAPH in extract_page_text(html, BlockRules(most_links=1))


def test_flat_pages_match_two_pass_reference():
    def classify_block(text: str) -> bool | None:
        if len(text) >= 70:
            return sum(
                word in STOP_WORDS for word in text.lower().split()
            ) >= 0.18 * len(text.split())

    rng = random.Random(3)
    for _ in range(300):
        texts = rng.sample(
            [
                FIRST_PARAGRAPH,
                *rng.choices([SECOND_PARAGRAPH, KEYWORDS, "Short.", "Also short"], k=7),
            ],
            8,
        )
        labels = list(map(classify_block, texts))
        neighbour_labels = [(labels[:i][::-1], labels[i:]) for i in range(len(texts))]
        context_labels = [
            all(
                next((label for label in side if label is not None), False)
                for side in pair
            )
            for pair in neighbour_labels
        ]
        expected = [
            text
            for text, label, context_label in zip(texts, labels, context_labels)
            if (context_label if label is None else label)
        ]
        assert (
            extract_page_text(
                "".join(f"<div>{text}</div>" for text in texts)
            ).splitlines()
            == expected
        )


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = '<article><p title="a > b"> A&amp;B &amp;lt;\n\t&#x1F600;&nbsp;<b>bo</b>ld<br>on 1 < 2<br> <br>Next'
    assert extract_page_text(html) == "A&B &lt; 😀 bold on 1 < 2\nNext"


@given(
    st.lists(
        st.sampled_from(
            [
                *'< > <p </p> <div> </div> <!-- =" <script> &# <li> <article>'.split(),
                "a ",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + FIRST_PARAGRAPH
    long_html = "<article>" + f"<p><b>{FIRST_PARAGRAPH}" * 5_000
    htmls = [None, "", nested_html, nested_html, long_html]
    expected_texts = [
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n".join([FIRST_PARAGRAPH] * 5_000),
    ]
    pages = spark.createDataFrame(
        [(None, html) for html in htmls], "page_id bigint, html string"
    )
    rows = as_dicts(
        extract_main_text(with_conflicting_columns(pages, "text", "N_chars"))
    )
    assert sort_rows((row["text"], row["n_chars"]) for row in rows) == sort_rows(
        (x, len(x)) for x in expected_texts
    )
    assert_conflicting_columns_preserved(rows)
    assert as_dicts(extract_main_text(pages.limit(0))) == []
