"""Tests for main-text extraction. All pages, reader comments and malformed markup are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text
from tests.support import assert_rows
from tierforge.llm import extraction, frames
from tierforge.llm.article_slots import select_article_slots, extract_slot_texts
from tierforge.llm.markup import tokenize
from tierforge.llm.wrappers import Term

SCHEMA = "page_id long, url string, html string"
FRAGMENTS = ["<p>x", "<h2>y</h2>", "<pre>z</pre>", "<ol>", "</ol>", "w"]
MENU = "<ul><li><a href=/a>Home</a><li><a href='/b?x>y'>News {noise}</a></ul>"
TEMPLATES = {
    "semantic": "<head><title>{noise}</title><script>var p='</p>'</script></head><header><h1>Site</h1></header><nav>"
    + MENU
    + "</nav><main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside>"
    "<div class='share-bar'>{noise}</div>"
    "<section id=comments><article><p>{chatter}</p></article></section></article></main><footer>{noise}</footer>",
    "classes": "<div id=cookieNotice>{noise}</div><div class='page has-sidebar'><div class=top-menu>{noise}</div>"
    "<div class='post post-{number}'><h1 class=title>{title}</h1>"
    "<div class=entry>{body}<div class=ad>{noise}</div></div></div><div class=sidebar><p>{noise}</p></div>"
    "<div class=comment-list><p>{chatter}</p></div><form><label>Name</label></form></div>",
    "nameless": "<div>"
    + MENU
    + "</div><div><h1>{title}</h1>{body}<div>Share this story</div></div>"
    "<div><h3>Elsewhere</h3><p>{noise}</p></div><div>Imprint and terms</div>",
    "coded": "<div class=c1>"
    + MENU
    + "</div><div class=c2><div class=c3><h1>{title}</h1>{body}</div>"
    "<div class=c4><div class=c5><p>{chatter}</p></div><div class=c5><p>{chatter}</p></div></div></div>"
    "<div class=c6>{noise}</div>",
    "table": "<form><table><tr><td>"
    + MENU
    + "<td><h1>{title}</h1>{body}<tr><td>Made by hand</table></form>",
    "title apart": "<div class=intro><h1>{title}</h1></div><div class=text>{body}</div><div class=end>{noise}</div>",
    "marked comments": "<div><h1>{title}</h1>{body}</div><div>"
    + "<article><p>{chatter}</article>" * 2
    + "</div>",
    "bare": MENU + "<h1>{title}</h1>{body}<div style='display: none'>{noise}</div>",
}


def page(template: str, page_id: int) -> tuple[str, str]:
    """Render a template and return the page's HTML and expected main text."""
    title = random_text(("title", page_id), 5)
    texts = [random_text((page_id, i), 30) for i in range(2 + page_id % 5)]
    block_formats = [
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
        "<p>{}",
    ]
    body = "".join(
        fmt.format(text.replace(" ", "\n  ", 1))
        for fmt, text in zip(block_formats, texts)
    )
    filler = {
        "noise": random_text(("noise", page_id), 6),
        "chatter": random_text(("chatter", page_id), 150),
        "number": page_id,
    }
    return template.format(title=title, body=body, **filler), " ".join([title, *texts])


def infer_page_wrapper(*pages: str) -> Term:
    wrapper = Term()
    for html in pages:
        wrapper.absorb(tokenize(html))
    return wrapper


def extract_article_text(html: str, wrapper: Term | None = None) -> str:
    return " ".join(
        extract_slot_texts(
            tokenize(html), select_article_slots(wrapper or infer_page_wrapper(html))
        )
    )


def test_mismatches_generalize_to_slots_optionals_and_repeated_groups():
    wrapper = infer_page_wrapper(
        "<h1>Site</h1><h2>a</h2><p>b",
        "<h1>Site</h1><pre>new</pre><h2>c</h2><p>d<p>e<h2>f</h2><p>g",
    )
    assert (
        wrapper.expression()
        == "<h1>#fixed</h1><pre>#fixed</pre>?(<h2>#slot</h2><p>#slot</p>+)+"
    )
    assert wrapper.matches(tokenize("<h1>x</h1>" + "<h2>x</h2><p>x" * 5))
    for html in (
        "<h2>x</h2><p>x",
        "<h1>x</h1><h2>x</h2>",
        "<h1>x</h1><h1>x</h1><h2>x</h2><p>x",
        "<h1>x</h1><ol>x",
    ):
        assert not wrapper.matches(tokenize(html))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6))
def test_single_pass_and_merged_wrappers_match_all_input_pages(pages):
    merged = Term()
    for partition in (pages[::2], pages[1::2]):
        merged.merge(Term.from_json(infer_page_wrapper(*partition).to_json()))
    for wrapper in (infer_page_wrapper(*pages), merged):
        assert all(wrapper.matches(tokenize(html)) for html in pages)


@pytest.mark.parametrize("count", [1, 2, 12])
@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_article_without_boilerplate(name, count):
    pages = dict(page(TEMPLATES[name], page_id) for page_id in range(count))
    wrapper = infer_page_wrapper(*pages)
    # Unmarked text inside the article is only detected as boilerplate once it appears on several pages.
    undetected_boilerplate = (
        " Share this story" if name == "nameless" and count < 3 else ""
    )
    assert [extract_article_text(html, wrapper) for html in pages] == [
        text + undetected_boilerplate for text in pages.values()
    ]


def test_handles_hosts_with_multiple_templates_or_only_duplicate_pages():
    pages = dict(
        page(template, page_id)
        for template in list(TEMPLATES.values())[:4]
        for page_id in range(5)
    )
    wrapper = infer_page_wrapper(*pages)
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )
    html, text = page(TEMPLATES["semantic"], 0)
    assert extract_article_text(html, infer_page_wrapper(*[html] * 9)) == text


@pytest.mark.parametrize("name", ["semantic", "classes", "nameless"])
def test_rare_blocks_in_duplicated_article_are_not_treated_as_boilerplate(name):
    pages = dict(page(TEMPLATES[name], page_id) for page_id in (0, 5, 10))
    html, text = page(TEMPLATES[name], 3)
    pages |= {
        html.replace(random_text(("noise", 3), 6), random_text(seed, 6)): text
        for seed in range(9)
    }
    merged = Term()
    for html in pages:
        merged.merge(Term.from_json(infer_page_wrapper(html).to_json()))
    for wrapper in (infer_page_wrapper(*pages), merged):
        assert [extract_article_text(html, wrapper) for html in pages] == list(
            pages.values()
        )


@pytest.mark.parametrize(
    "template",
    [
        "<div class=top><h1>The Site</h1></div><div class=post><h2 class=title>{title}</h2>{body}</div>",
        "<h1>The Site</h1><div class=post><h2 class=title>{title}</h2>{body}</div><div class=end>{noise}</div>",
        "<div class=page><h2>{title}</h2><div class=text>{body}</div></div><div class=end>{noise}</div>",
        "<h2>Latest news</h2><article><h2 class=title><a href=/{number}>{title}</a></h2>{body}</article>",
    ],
    ids=["boxed site name", "bare site name", "title above the text", "linked title"],
)
def test_extracts_title_from_subheading_and_excludes_site_name(template):
    pages = dict(page(template, page_id) for page_id in range(6))
    wrapper = infer_page_wrapper(*pages)
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


def test_preserves_title_shared_by_article_versions():
    template = (
        "<div><h1>One title</h1>"
        + "<section><h2>{0}</h2><p>{0}</section>" * 2
        + "</div>"
    )
    pages = {
        template.format(random_text(seed, 9)): "One title"
        + f" {random_text(seed, 9)}" * 4
        for seed in range(6)
    }
    wrapper = infer_page_wrapper(*pages)
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;<i>in</i>line<br>next <a href=x>link</a>",
            "a&b <i> é inline next link",
        ),
        ("1 < 2 <!-- <p>hidden --> plain", "1 < 2 plain"),
        ("<P>open <STYLE>p{}</STYLE>end<p class='cut", "open end"),
        ("</div></p>stray" + "<div>" * 3_000 + "deep", "stray deep"),
        ("<nav>only a menu</nav>", ""),
        (
            "<article><h1>a</h1><h2><a href=#b>b</a></h2><p>c<div><h3><a href=/d>d</a></h3></div></article>",
            "a b c",
        ),
        (
            "<section><h1>a</h1><p>b</section>"
            + "<section><h2>c</h2><p>d</section>" * 2,
            "a b c d c d",
        ),
    ],
)
def test_handles_malformed_and_inline_markup(html, text):
    assert extract_article_text(html) == text


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_TERMS": 5, "MAX_OPEN_HOSTS": 1}], ids=["wrapped", "grown"]
)
def test_extracts_main_text_for_every_row(spark, many_partitions, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(extraction, name, value)
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    hosts = ("semantic", "coded")
    rows = [
        (n, f"https://{name}.example/{n}", *page(TEMPLATES[name], n))
        for name in hosts
        for n in range(9)
    ]
    rows += [
        rows[0],
        (None, None, *page(TEMPLATES["bare"], 1)),
        (1, rows[0][1], None, ""),
        (2, "x", "", ""),
    ]
    rows += [(3, "//long.example", "<p>word" * 20_000, " ".join(["word"] * 20_000))]
    articles_df = extraction.extract_main_text(
        documents(spark, [row[:3] for row in rows], SCHEMA)
    )
    assert_rows(
        articles_df.drop("matched"),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert articles_df.filter("matched").count() == 20


@pytest.mark.parametrize("count", [12, 300], ids=["few anchors", "many anchors"])
def test_host_wrapper_generalizes_over_page_specific_ids_and_classes(
    spark, many_partitions, count
):
    rows = []
    for page_id in range(count):
        slug = "".join(chr(ord("k") + int(digit)) for digit in str(page_id))
        title = random_text(("title", page_id), 5)
        note = random_text(("note", page_id), 9)
        texts = {
            f"{slug}-notes-{section}": random_text((page_id, section), 20)
            for section in "abcde"
        }
        body = "".join(
            f"<h2 id={anchor}>{anchor}</h2><p>{text}</p>"
            for anchor, text in texts.items()
        )
        body += f"<div class=box-{slug}>{note}</div><div class=promo-{slug}>Buy {slug}</div><p id=motto>Read on</p>"
        html = TEMPLATES["nameless"].format(
            title=title, body=body, noise=random_text(("noise", page_id), 6)
        )
        text = " ".join([title, *map(" ".join, texts.items()), note])
        rows.append((page_id, f"https://docs.example/{page_id}", html, text))
    pages_df = documents(spark, [row[:3] for row in rows], SCHEMA)
    wrappers_df = extraction.infer_wrappers(pages_df)
    assert_rows(
        extraction.extract_main_text(pages_df, wrappers_df),
        [(n, url, text, True) for n, url, _, text in rows],
    )
    assert len(list(Term.from_json(wrappers_df.first().wrapper).walk())) < 250


def test_empty_input_returns_no_rows(spark):
    assert_rows(extraction.extract_main_text(documents(spark, [], SCHEMA)), [])
