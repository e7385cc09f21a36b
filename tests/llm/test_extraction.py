"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsieve.llm import queries
from starsieve.llm.extraction import STOP_WORDS, extract_main_text, extract_page_text
from starsieve.llm.page_blocks import extract_blocks
from starsieve.sources.tables import create_small_table
from tests.llm.support import assert_same_rows, read_columns, with_conflicting_columns

GOOD = " ".join(["The light of the galaxy is bent by a mass that no one has seen."] * 4)
NEAR_GOOD = (
    "It is one of the few cases in which the lens and the source are both known."
)
KEYWORDS = " ".join(["cheap telescope eyepiece tripod filter sale"] * 6)
LINKS = '<a href="/a">Home</a> | <a href="/b">About the site</a>'
HTML_FRAGMENTS = [
    *"<>/&#;![]-=\"' x1",
    "<p",
    "<li>",
    "</p>",
    "<a href>",
    "<![",
    "h1",
    "<article>",
]


def make_page(*blocks: str) -> str:
    return "".join(
        block if block.startswith("<h") else f"<div>{block}</div>" for block in blocks
    )


@pytest.mark.parametrize(
    "blocks, kept",
    [
        ([LINKS, GOOD, KEYWORDS], [GOOD]),
        ([GOOD, f'<a href="/">{GOOD}</a>'], [GOOD]),
        (
            ["Log in", GOOD, "Indeed.", "Yes.", GOOD, "Top"],
            [GOOD, "Indeed.", "Yes.", GOOD],
        ),
        ([GOOD, "Share", LINKS, "More", GOOD], [GOOD, GOOD]),
        ([GOOD, "So:", NEAR_GOOD, LINKS, NEAR_GOOD, LINKS], [GOOD, "So:", NEAR_GOOD]),
        (
            [LINKS, "<h1>Lenses</h1>", GOOD, "<h3>See also</h3>", LINKS],
            ["Lenses", GOOD],
        ),
        ([LINKS, NEAR_GOOD, LINKS], [NEAR_GOOD]),
        ([LINKS, "Nothing here"], []),
    ],
)
def test_classifies_blocks_by_content_then_context_without_semantic_markup(
    blocks, kept
):
    assert extract_page_text(make_page(*blocks)).splitlines() == kept


def test_removes_boilerplate_that_resembles_prose():
    source = f"""<html><head><title>{GOOD}</title><style>p {{ margin: 0 }}</style>
        <body class="sidebar"><header><h1>Site</h1>{GOOD}</header><nav>{GOOD}</nav>
        <div id="cookieNotice">{GOOD}</div><main class="has-sidebar"><article>
        <header><h1><a href="/here">Title</a></h1><p>By someone</p></header>
        <p>First.<p class="ad">{GOOD}<p>{KEYWORDS}<script>let end = "</p>";</script>
        <ul><li>{LINKS}<li>{LINKS}</ul><p>{GOOD}</p><aside>{GOOD}</aside><p hidden>{GOOD}</p>
        <p>Last, with <a href="/x">a link</a>.<!-- {GOOD} --><form><label>{GOOD}</label></form>
        <section id="comments"><article><p>{GOOD}</p></article></section>
        </article><div>{GOOD}</div></main><footer>{GOOD}"""
    expected = ["Title", "First.", KEYWORDS, GOOD, "Last, with a link."]
    assert extract_page_text(source).splitlines() == expected


def test_topic_classes_and_heading_ids_do_not_mark_boilerplate():
    source = '<article class="post tag-cookies"><h2 id="search">Search</h2><p>Try it.</article>'
    assert extract_page_text(source).splitlines() == ["Search", "Try it."]


def test_keeps_main_text_despite_form_wrapper_and_teaser_article():
    source = f"<form><h1>Title</h1><p>{GOOD}</p><nav>{GOOD[:90]}</nav></form><article>Ad</article>"
    assert extract_page_text(source).splitlines() == ["Title", GOOD]


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', "form"])
def test_keeps_article_inside_page_wrapper(wrapper):
    source = f"""<{wrapper}><article><header><h1>Title</h1></header><p>{GOOD}</p></article>
        <div class="sidebar">{GOOD}</div>"""
    assert extract_page_text(source).splitlines() == ["Title", GOOD]
    assert (
        extract_page_text(
            f"<header><h1>Site</h1></header><{wrapper}><article><p>Brief."
        )
        == "Brief."
    )


@pytest.mark.parametrize(
    "name",
    ['class="text-widget"', 'id="side-effects"', 'id="related-work"', 'id="search"'],
)
def test_keeps_prose_with_ambiguous_class_or_id(name):
    source = f"<article><h1>Title</h1><p>{GOOD}<section {name}><h2>Part</h2><p>Brief.</section>"
    assert extract_page_text(source).splitlines() == ["Title", GOOD, "Part", "Brief."]
    assert (
        extract_page_text(f"<section {name}><p>{GOOD}</section>" * 2).splitlines()
        == [GOOD] * 2
    )


@pytest.mark.parametrize(
    "opening", ['<article class="post comments-open">', f"<nav>{LINKS}"]
)
def test_element_containing_headline_and_main_text_is_not_boilerplate(opening):
    source = f'{opening}<h1>Title</h1><p>{GOOD}<div class="comment">{GOOD}</div>'
    assert extract_page_text(source).splitlines() == ["Title", GOOD]


def test_inline_boilerplate_class_does_not_remove_words_mid_sentence():
    source = '<article><p>Do <b class="alert">not</b> look at the sun.<p><i class="ad">Buy!</i>'
    assert extract_page_text(source) == "Do not look at the sun."


def test_language_without_stop_list_falls_back_to_length_and_link_density():
    russian = " ".join(
        ["Свет далёкой галактики отклоняется массой, которую никто не видел."] * 4
    )
    source = make_page(LINKS, russian, "Итак.", russian, "Наверх", LINKS)
    assert extract_page_text(source).splitlines() == [russian, "Итак.", russian]


def test_main_text_overrides_misleading_markup_except_in_comment_sections():
    assert (
        extract_page_text(f"<article><h1>Title</h1></article>{make_page(GOOD)}")
        == f"Title\n{GOOD}"
    )
    long_text = " ".join([GOOD] * 5)
    assert long_text in extract_page_text(
        f"<p>{GOOD}<aside>{long_text}</aside><p>{GOOD}"
    )
    assert (
        extract_page_text(
            f'<p>{NEAR_GOOD}<div id="comments">{make_page(long_text) * 20}'
        )
        == NEAR_GOOD
    )


def reference_passes(source: str) -> list[str]:
    """Return content blocks using naive classification passes. Supports only divs and links."""
    texts, link_lengths = [], []
    for fragment in re.split("</?div>", source):
        if text := " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split()):
            texts.append(text)
            link_lengths.append(
                sum(
                    len(html.unescape(a))
                    for a in re.findall("<a .*?>(.*?)</a>", fragment)
                )
            )
    stop_word_flags = [
        [word in STOP_WORDS for word in re.findall(r"\w+", t.lower())] for t in texts
    ]
    use_stop_words = sum(map(sum, stop_word_flags)) >= 0.05 * sum(
        map(len, stop_word_flags)
    )
    labels = ""
    for text, link_length, flags in zip(texts, link_lengths, stop_word_flags):
        density = sum(flags) / max(len(flags), 1) if use_stop_words else 1
        density_label = (
            "G"
            if density >= 0.18 and len(text) >= 200
            else "n" if density >= 0.1 else "B"
        )
        labels += (
            "B"
            if link_length > 0.33 * len(text)
            else "s" if len(text) < 70 else density_label
        )
    run_pattern = "[sn]*G[snG]*" if "G" in labels else ".+"
    labels = re.sub(run_pattern, lambda match: match[0].replace("n", "G"), labels)
    labels = re.sub("(?<=G)s+(?=G)", lambda match: "G" * len(match[0]), labels)
    return [text for text, label in zip(texts, labels) if label == "G"]


def extract_article_text(source: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", source)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_classification_passes_extract_sample_articles_without_semantic_markup(
    data_folders,
):
    n_extracted = n_expected = n_correct = 0
    for (source,) in read_columns(data_folders["sf0.1"], "pages", "html"):
        tag_pattern = r"<(/?)(?:nav|ul|li|article|h1|p|footer|div)\b[^>]*>"
        plain_html = re.sub(tag_pattern, r"<\1div>", source[source.index("<body>") :])
        text = extract_page_text(plain_html)
        assert text == "\n".join(reference_passes(plain_html))
        extracted = Counter(text.split())
        expected = Counter(extract_article_text(source).split())
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
        n_correct += (extracted & expected).total()
    assert n_correct / n_extracted > 0.95 and n_correct / n_expected > 0.9


@pytest.mark.parametrize(
    "source, texts",
    [
        ("<p> a\n\t b&nbsp;c </p>", ["a b c"]),
        ("&amp;lt; &#233;&#x1F600; &lt;p&gt;", ["&lt; é😀 <p>"]),
        ("un<b>bro</b>ken<br>line<br> <br>next", ["unbroken line", "next"]),
        ("<p><b>one<br><p>two</i></div></p>three", ["one", "two", "three"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ('<p title="a > b">1 < 2<span style="display: none">x</span>!', ["1 < 2!"]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
        ("cut" + "<a " * 50_000, ["cut"]),
        ("<![if x]>kept<![<><!-- never <p>closed", ["kept"]),
    ],
    ids=range(11),
)
def test_extract_blocks_decodes_and_normalizes_text(source, texts):
    assert [block.text for block in extract_blocks(source)] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_extract_main_text_handles_edge_case_rows(spark):
    def make_pages_df(rows):
        df = create_small_table(spark, rows, "page_id long, url string, html string")
        return with_conflicting_columns(df)

    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "v", make_page(GOOD)),
        (None, "v", make_page(GOOD)),
    ]
    rows.append((3, "w", make_page(GOOD) * 10_000))
    texts = ["", "", GOOD, GOOD, "\n".join([GOOD] * 10_000)]
    assert_same_rows(
        extract_main_text(make_pages_df(rows)),
        [(*r[:2], text) for r, text in zip(rows, texts)],
    )
    assert_same_rows(extract_main_text(make_pages_df([])), [])


def test_page_texts_returns_exact_article_text_for_sample_pages(spark, data_folders):
    rows = read_columns(data_folders["sf0.1"], "pages", "page_id", "url", "html")
    expected = [
        (*row[:2], extract_article_text(row[2]), len(extract_article_text(row[2])))
        for row in rows
    ]
    assert_same_rows(queries.page_texts(spark, data_folders["sf0.1"]), expected)
