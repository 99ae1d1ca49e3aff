"""Select the wrapper slots that contain article content, using statistics from all of the wrapper's pages."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace

from tierforge.llm.markup import HEADINGS, TEXT, Token
from tierforge.llm.wrappers import Term

# Tags, and keywords in class, id and role names, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr hidden login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_PROSE_TAGS = frozenset("blockquote dl figure ol p pre ul".split()) | HEADINGS | {TEXT}
MAX_LINK_DENSITY = 0.5
# A child element with at least this fraction of the text is treated as the article container.
DOMINANT_TEXT_RATIO = 0.6

# The selected subtree of a wrapper, as nested labels leading to text nodes.
Slots = dict[str, "Slots"]


def select_article_slots(wrapper: Term) -> Slots:
    """Remove boilerplate, find the element that contains most of the remaining text, and return its slots."""
    page = _remove_boilerplate(wrapper, in_article=False)
    if any(
        _is_secondary_title(term.body[0], wrapper.seen)
        for term in page.walk()
        if term.body
    ):
        page = _remove_site_name(page, is_widespread=False)
    article = _prune_to_article(page, wrapper.seen)
    has_prose = any(
        term.is_slot and term.linked <= MAX_LINK_DENSITY * term.chars
        for term in article.walk()
    )
    return _collect_slots(
        article, drop_fixed=has_prose, is_top=True, is_widespread=False
    )


def extract_slot_texts(tokens: Sequence[Token], slots: Slots) -> Iterator[str]:
    """Yield the text of the selected slots in document order."""
    for token in tokens:
        if token.label in slots:
            yield from (
                [token.text]
                if token.label == TEXT
                else extract_slot_texts(token.children, slots[token.label])
            )


def extract_marker_keywords(name: str) -> set[str]:
    """Return the keywords in a class, id or role name that mark its element as boilerplate or article content."""
    words = (
        set() if re.match("(has|no|with|tag|category)-", name) else set(name.split("-"))
    )
    return {
        word
        for word in words
        if word in _BOILERPLATE_KEYWORDS
        or word in _ARTICLE_KEYWORDS
        or word == "header"
    }


def _parse_label(term: Term) -> tuple[str, list[str]]:
    """Split an element's label into its tag and its class, id and role names."""
    tag, *names = term.label.partition(">")[0].split(".")
    return tag, names


def _contains_tag(term: Term, *tags: str) -> bool:
    return any(_parse_label(node)[0] in tags for node in term.walk())


def _remove_boilerplate(term: Term, in_article: bool) -> Term:
    in_article = in_article or _parse_label(term)[0] in ("article", "main")
    content_children = [
        child for child in term.body if not _is_boilerplate(child, in_article)
    ]
    return replace(
        term,
        body=[_remove_boilerplate(child, in_article) for child in content_children],
    )


def _is_boilerplate(term: Term, in_article: bool) -> bool:
    tag, names = _parse_label(term)
    keywords = {keyword for name in names for keyword in extract_marker_keywords(name)}
    if tag == "header" or "header" in keywords:
        return not (
            (in_article or keywords & _ARTICLE_KEYWORDS)
            and _contains_tag(term, "h1", "h2")
        )
    if tag in ("article", "main"):
        return bool(keywords & {"comment", "reply", "related", "sponsored", "hidden"})
    # Some sites wrap the whole page in a form, or in a layout class such as "content-sidebar".
    wraps_page = (
        _contains_tag(term, "main")
        or _contains_tag(term, "h1")
        and _contains_tag(term, "article" if tag != "form" else "p")
    )
    return (
        bool(tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS)
        and not wraps_page
    )


def _is_secondary_title(term: Term, n_pages: int) -> bool:
    """Return whether ``term`` is an h2 or h3 heading with variable text that appears once on every page."""
    return (
        _parse_label(term)[0] in ("h2", "h3")
        and term.seen == n_pages
        and _contains_slot(term)
    )


def _remove_site_name(term: Term, is_widespread: bool) -> Term:
    """Remove h1 headings that are identical across different articles and have no sibling paragraph."""
    if _parse_label(term)[0] == "article" or any(
        _parse_label(child)[0] == "p" and _contains_slot(child) for child in term.body
    ):
        return term
    children = ((child, _is_widespread(child, is_widespread)) for child in term.body)
    retained = (
        (child, widespread)
        for child, widespread in children
        if not widespread or _parse_label(child)[0] != "h1" or _contains_slot(child)
    )
    return replace(
        term,
        body=[_remove_site_name(child, widespread) for child, widespread in retained],
    )


def _contains_slot(term: Term) -> bool:
    return any(node.is_slot for node in term.walk())


def _is_widespread(term: Term, is_parent_widespread: bool) -> bool:
    return term.is_widespread or is_parent_widespread and not term.optional


def _weight(term: Term) -> float:
    """Count non-link characters across all pages. Static text is counted only once."""
    text_nodes = (node for node in term.walk() if node.label == TEXT)
    return sum(
        (node.chars - node.linked) / (1 if node.is_slot else node.seen)
        for node in text_nodes
    )


def _prune_to_article(term: Term, n_pages: int) -> Term:
    """Prune ``term`` to the article and the paths that lead to it."""
    candidates, n_pages = [child for child in term.body if _weight(child)], min(
        n_pages, term.seen
    )
    best = (
        _find_article_child(candidates)
        if candidates and _parse_label(term)[0] != "article"
        else None
    )
    if best is None:
        return term
    preceding = term.body[: term.body.index(best)]
    secondary_titles = [
        child for child in preceding[-1:] if _is_secondary_title(child, best.seen)
    ]
    titles = (
        []
        if _contains_tag(best, "h1")
        else [child for child in preceding if _contains_tag(child, "h1")][-1:]
        or secondary_titles
    )
    # On a site with several templates, the child that contains the article varies by page.
    selected = [best]
    n_uncovered = n_pages - best.seen
    for other in sorted(
        candidates,
        key=lambda child: (
            not _contains_tag(child, "h1"),
            -_weight(child) / child.seen,
        ),
    ):
        if (
            other is not best
            and other.optional
            and (other.seen <= n_uncovered or other.repeated and n_uncovered > 0)
        ):
            selected.append(other)
            n_uncovered -= 0 if _is_prose(other) else other.seen
    return replace(
        term,
        body=titles
        + [
            _prune_to_article(child, n_pages)
            for child in selected
            if child not in titles
        ],
    )


def _find_article_child(children: Sequence[Term]) -> Term | None:
    """Find the child containing the whole article by semantic tags, h1 or text weight. Return None if there is none."""
    containers = (child for child in children if not _is_prose(child))
    h1_child = max(
        (child for child in containers if _contains_tag(child, "h1")),
        key=_weight,
        default=None,
    )
    if semantic_children := [
        child for child in children if _contains_tag(child, "article", "main")
    ]:
        best = max(
            semantic_children,
            key=lambda child: (_contains_tag(child, "h1"), _weight(child)),
        )
        # Teasers and reader comments often use the article tag too, but they appear as repeated elements.
        if _contains_tag(best, "h1") or not (
            h1_child and _contains_tag(h1_child, "p") and _is_thread(best)
        ):
            return best
    if h1_child and any(
        child.repeated and child.label == "section>h2" for child in children
    ):
        return None
    largest = max(children, key=_weight)
    prefer_h1 = h1_child and (
        _is_thread(largest)
        or _weight(h1_child) >= (1 - DOMINANT_TEXT_RATIO) * _weight(largest)
    )
    if prefer_h1 and _contains_tag(h1_child, "p"):
        return h1_child if h1_child is largest or not _is_prose(largest) else None
    if h1_child is largest:
        return h1_child
    if (
        _is_prose(largest)
        or largest.repeated
        or any(_parse_label(child)[0] == "h1" for child in children)
    ):
        return None
    scales = (
        min(largest.seen / child.seen, 1) if child.optional else 1 for child in children
    )
    total_weight = sum(
        scale * _weight(child) for scale, child in zip(scales, children, strict=True)
    )
    return largest if _weight(largest) >= DOMINANT_TEXT_RATIO * total_weight else None


def _is_prose(term: Term) -> bool:
    return _parse_label(term)[0] in _PROSE_TAGS


def _is_thread(term: Term) -> bool:
    """Return whether most of the text is in repeated non-prose containers, such as reader comments or teasers."""
    containers = (node for node in term.walk() if node.repeated and not _is_prose(node))
    return any(
        _weight(container) >= DOMINANT_TEXT_RATIO * _weight(term)
        for container in containers
    )


def _collect_slots(
    term: Term, drop_fixed: bool, is_top: bool, is_widespread: bool
) -> Slots:
    slots = {}
    is_only_path = is_top and len(term.body) == 1
    for child in term.body:
        if child.label == TEXT:
            is_template = (
                drop_fixed and not child.is_slot and is_widespread and not term.repeated
            )
            if not is_template or _parse_label(term)[0] == "h1":
                slots[TEXT] = {}
        elif is_only_path or not _is_menu(child):
            slots[child.label] = _collect_slots(
                child, drop_fixed, is_only_path, _is_widespread(child, is_widespread)
            )
    return slots


def _is_menu(term: Term) -> bool:
    text_nodes = [node for node in term.walk() if node.label == TEXT]
    is_link_dense = sum(node.linked for node in text_nodes) > MAX_LINK_DENSITY * sum(
        node.chars for node in text_nodes
    )
    return (
        is_link_dense
        and term.label != "p"
        and _parse_label(term)[0] not in HEADINGS
        and not _contains_tag(term, "h1")
    )
