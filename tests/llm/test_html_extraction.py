"""Tests for HTML main-text extraction, using synthetic pages."""

from random import Random

import pytest

from linemill.llm.html_extraction import extract_main_text, extract_page_text
from linemill.llm.queries import page_main_texts
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    generate_sentence,
    with_conflicting_columns,
    words,
    write_corpus,
)

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><div role='dialog'><p>{notice}</p></div>"
        "<main><article><header>{title}</header>{body}<footer>{legal}</footer></article>"
        "<section>{comments}</section></main><aside>{teasers}</aside><footer>{legal}</footer>"
    ),
    "named boxes": (
        "<div class='page has-sidebar'><div id='topMenu'>{menu}</div>"
        "<div class='cookie-bar'>{notice}</div><div class='post'>{title}<div class='entry'>{body}"
        "<div class='ad-slot'>{notice}</div></div><div id='comments'>{comments}</div></div>"
        "<div class='sidebar'>{teasers}</div><div class='site-footer'>{legal}</div></div>"
    ),
    "meaningless names": (
        "<div class='x1'>{menu}</div><div class='q'><p>{notice}</p></div><div class='w'>"
        "<div class='k7'>{title}{body}</div><div class='z'>{comments}</div></div>"
        "<div class='x2'>{teasers}</div><div class='x3'>{legal}</div>"
    ),
    "no names": (
        "<div>{menu}</div><div><p>{notice}</p></div><div>{title}{body}</div>"
        "<div>{comments}</div><div>{teasers}</div><div><p>{legal}</p></div>"
    ),
    "table": (
        "<table><tr><td colspan=2>{menu}<tr><td>{teasers}<td>{title}{body}"
        "<tr><td colspan=2>{legal}</table>"
    ),
    "form as wrapper": "<form><div>{menu}</div><div>{title}{body}</div><div>{legal}</div></form>",
    "named article header": (
        "<div class='site-header'><h1>Site</h1>{menu}</div><div><div class='post-header'>{title}"
        "</div><div class='text'>{body}</div></div><div>{comments}</div><div>{legal}</div>"
    ),
    "headline apart": (
        "<div>{menu}</div><div class='a'><div class='b'>{title}</div><div class='c'>{body}</div>"
        "</div><div class='d'>{comments}</div><div>{legal}</div>"
    ),
    "comments under a heading": (
        "<article>{title}{body}<section><h3>15 comments</h3>{comments}</section></article>"
    ),
    "names run together": (
        "<div id='content'>{title}{body}<ins class='advertbox'>{notice}</ins>"
        "<div class='commentlist'>{comments}</div></div><div id='pagefooter'>{legal}</div>"
    ),
    "state in a class": (
        "<article class='post comments-open'>{title}{body}</article><div>{comments}</div>"
    ),
    "site name as h1": (
        "<div><h1>Site</h1>{menu}</div><div><p>{notice}</p></div>"
        "<article><header>{minor_title}</header>{body}</article><div>{comments}</div>"
    ),
    "form without h1": "<form><div>{menu}</div><div>{minor_title}{body}</div></form>",
    "article without a box": (
        "<div class='q'><p>{notice}</p></div><div>{menu}</div>{title}{body}"
        "<div><p>© 2025 {legal}</p></div>"
    ),
    "sign-up box without a form": (
        "<div>{menu}</div><div>{title}{body}"
        "<div><p>{notice}</p><div><input type='email'><button>Go</button></div></div></div>"
    ),
    "wrapper named after its sidebar": (
        "<div class='sidebar-left'><main>{minor_title}{body}</main>"
        "<div class='sidebar'>{notice}</div></div><div>{comments}</div>"
    ),
}


def page(layout: str, rng: Random) -> tuple[str, list[str]]:
    """Generate a page in the given layout and return its HTML and expected article text blocks."""
    title, heading, *items = (" ".join(words(rng, 4)) for _ in range(4))
    paragraphs = [
        generate_sentence(rng, rng.randint(15, 80)) for _ in range(rng.randint(2, 8))
    ]
    quote = generate_sentence(rng, 12)
    body = (
        f"<p>{paragraphs[0]}<h2>{heading}</h2><ul><li>{items[0]}<li>{items[1]}</ul>"
        f"<blockquote><p>{quote}</blockquote><p>So.<p>{'</p><p>'.join(paragraphs[1:])}</p>"
    )
    html = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        minor_title=f"<h2>{title}</h2>",
        body=body,
        menu=" | ".join(f"<a href='/{word}'>{word}</a>" for word in words(rng, 12)),
        notice=generate_sentence(rng, 30),
        legal=generate_sentence(rng, 20),
        teasers="".join(
            f"<p><a href='/'>{generate_sentence(rng, 8)}</a></p>" for _ in range(5)
        ),
        comments="".join(
            f"<div><b>{name}</b><p>{generate_sentence(rng, 30)}</p></div>"
            for name in words(rng, 15)
        ),
    )
    return html, [title, paragraphs[0], heading, *items, quote, "So.", *paragraphs[1:]]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    for seed in range(40):
        html, expected = page(layout, Random(seed))
        assert extract_page_text(html).split("\n") == expected


def test_extracts_article_by_density_without_headline_or_markup_hints():
    rng = Random(1)
    article = [generate_sentence(rng, 40) for _ in range(6)]
    replies = "".join(
        f"<div><p>{generate_sentence(rng, 20)}</p></div>" for _ in range(8)
    )
    html = f"<div>{generate_sentence(rng, 25)}</div><div><p>{'<p>'.join(article)}</div><div>{replies}</div>"
    assert extract_page_text(html).split("\n") == article


@pytest.mark.parametrize("entry", ["div", "li", "article"])
def test_prefers_short_article_over_long_notice_and_comments(entry):
    rng = Random(2)
    article = generate_sentence(rng, 8)
    comments = "".join(
        f"<{entry}><b>{name}</b><p>{generate_sentence(rng, 120)}</p></{entry}>"
        for name in words(rng, 6)
    )
    html = (
        f"<div><p>{generate_sentence(rng, 200)}</p></div>"
        f"<div><div><h1>Brief</h1><p>{article}</p></div><div>{comments}</div></div>"
    )
    assert extract_page_text(html).split("\n") == ["Brief", article]


@pytest.mark.parametrize("frame", ["{}", "<div>{}</div>", "<article>{}</article>"])
@pytest.mark.parametrize(
    "box", ["<div class=u>{}</div>", "<div><p>{}</div>", "<p class=u>{}</p>"]
)
def test_keeps_lead_paragraph_and_drops_byline(frame, box):
    lead, *body = (
        generate_sentence(Random(seed), n) for seed, n in enumerate((10, 70, 70, 70))
    )
    article_start = (
        f"<h1>Title</h1><div class=w>By Ann</div>{box.format(lead)}<div class=v><p>"
    )
    html = frame.format(f"{article_start}{'<p>'.join(body)}</div>")
    assert extract_page_text(html).split("\n") == ["Title", lead, *body]


def test_keeps_headings_and_lists_across_article_sections():
    first, second, third = (
        generate_sentence(Random(seed), n) for seed, n in enumerate((90, 90, 50))
    )
    html = (
        f"<div><h1>Title</h1><div class=u><p>{first}<p>{second}</div>"
        f"<div class=v><h2>More</h2><p>{third}<ul><li>Item</ul></div></div>"
    )
    assert extract_page_text(html).split("\n") == [
        "Title",
        first,
        second,
        "More",
        third,
        "Item",
    ]


def test_keeps_checkbox_text_and_copyright_lines_inside_article():
    first, task, licence = (generate_sentence(Random(seed), 40) for seed in (1, 2, 3))
    html = (
        f"<article><h1>Title</h1><div>{first}</div><div><input type=checkbox>{task}</div>"
        f"<div>© 2025 {licence}</div></article>"
    )
    assert extract_page_text(html).split("\n") == [
        "Title",
        first,
        task,
        f"© 2025 {licence}",
    ]


@pytest.mark.parametrize("box", ["p", "div"])
def test_separates_short_article_without_container_from_notice_and_menu(box):
    notice = generate_sentence(Random(1), 60)
    article = generate_sentence(Random(2), 10)
    html = (
        f"<div class=q><p>{notice}</div><div><a href=a>Home</a> <a href=b>News</a></div>"
        f"<h1>Brief</h1><{box}>{article}</{box}>"
    )
    assert extract_page_text(html).split("\n") == ["Brief", article]


def test_keeps_lists_tables_and_code_comments_inside_article():
    first, last = (generate_sentence(Random(seed), 40) for seed in (1, 2))
    html = (
        f"<div><h1>Title</h1><p>{first}<ul><li><b>One</b><p>Stir.<li><b>Two</b><p>Bake.</ul>"
        "<table><tr><td>a<td>1<tr><td>b<td>2</table><pre><span class='comment'># note</span></pre>"
        f"<section><h2>Part</h2><p>{last}</section></div>"
    )
    inner_blocks = [
        "One",
        "Stir.",
        "Two",
        "Bake.",
        "a",
        "1",
        "b",
        "2",
        "# note",
        "Part",
    ]
    assert extract_page_text(html).split("\n") == ["Title", first, *inner_blocks, last]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b &lt;i&gt; &#233;&#xE9; &amp;amp; &am", "a & b <i> éé &amp; &am"),
        (
            "<p> one\n\ttwo&nbsp; th<b>re</b>e <a href=x>four</a> </p>",
            "one two three four",
        ),
        ("<p><b>open<br><p>next</b> one</p>", "open\nnext one"),
        (
            "<script>var t='</p><p>no';</script><style>p{}</style><p>yes<!-- <p>no -->",
            "yes",
        ),
        ("<title>no</title><P TITLE='a > b'>1 < 2</P>", "1 < 2"),
        (
            "<p>shown<span hidden>no</span><p style='display: none'>no<p>too",
            "shown\ntoo",
        ),
        (
            "<p>text<button>no</button><svg/> goes on<svg><text>no</text></svg>",
            "text goes on",
        ),
        ("</div></p>just text", "just text"),
        ("<p>cut <a href='x", "cut"),
        ("<![bad[ x ]]><?php ?><p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>menu</nav><footer>All rights reserved.</footer>", ""),
        ("<ul><li><a href=a>only</a><li><a href=b>links</a></ul>", ""),
        ("<div class=a><p>tie.</div><div class=b><p>tie.</div>", "tie.\ntie."),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_page_text(html) == text


def test_does_not_truncate_long_or_deeply_nested_pages():
    assert extract_page_text("<p>Some words.</p>" * 50_000).count("\n") == 49_999
    assert extract_page_text("<div>" * 20_000 + "Deep.") == "Deep."
    assert extract_page_text("<div>Step." * 20_000).count("Step.") == 20_000
    assert extract_page_text("<a b='" * 50_000) == ""


def test_fuzzed_markup_yields_text_without_tags():
    tags = (
        "div p h1 h2 article main section form header li td table pre span nav".split()
    )
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<a href=x>",
        "</a>",
        "<br>",
    ]
    fragments += [
        "<div class=post>",
        "<span class=ad>",
        "Comments",
        *["word", "A sentence."] * 5,
    ]
    rng = Random(3)
    for _ in range(5000):
        assert "<" not in extract_page_text(
            "".join(rng.choices(fragments, k=rng.randint(1, 40)))
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pages = [(1, None), (2, ""), (None, "<p>Twice.</p>"), (None, "<p>Twice.</p>")]
    df = with_conflicting_columns(
        create_local_dataframe(spark, pages, "page_id long, html string"), "text"
    )
    expected = [(None, "Twice."), (None, "Twice."), (1, ""), (2, "")]
    assert rows(extract_main_text(df), "page_id", "text") == expected


def test_lengths_are_in_code_points(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, pages=[(1, None, "<p>é🙂</p>")])
    assert rows(page_main_texts(spark, data_dir)) == [(1, None, "é🙂", 2)]
