"""Per-page HTML scanner used inside ``mapInArrow``.

A result page is tokenised once with the standard library's ``html.parser``
into a small element tree, and everything the jobs need is read from that
tree in the same pass: the listing-count texts, the two validity tests, the
listing container and the fields of every listing article in it.

Tree rules follow the forgiving parser the portal pages were written for:

* tag and attribute names are lower case; a repeated attribute keeps its
  last value; entities in text and attribute values are decoded;
* void elements (``br``, ``img``, ...) never hold children;
* an end tag closes back to its nearest open element of that name, and an
  end tag with no open match is ignored;
* text inside ``script``, ``style`` and ``template`` and comments are not
  text of the page; a comment splits the text around it into two strings.

Class selectors compare whole whitespace-separated tokens, so
``item-detail`` does not match ``item-detail-char``.  A two-token selector
such as ``item-price h2-simulated`` must equal the whole class list, in
order.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have children.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose text is not page text.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template", "rt", "rp"))

# Class names and tags of the portal's result-page markup.
COUNT_CLASS = "breadcrumb-navigation-element-info"
CONTAINER_CLASS = "items-container"
ARTICLE_TAG = "article"
ARTICLE_ID_ATTR = "data-element-id"
DETAIL_SPAN_CLASS = "item-detail"
PRICE_SPAN_CLASS = "item-price h2-simulated"
LINK_CLASS = "item-link"
DETAIL_BOX_CLASS = "item-detail-char"
TAG_BOX_CLASS = "listing-tags-container"
TAG_SPAN_CLASS = "listing-tags"


class Element:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        cls = attrs.get("class")
        self.classes = cls.split() if cls else []

    def has_class(self, selector: str) -> bool:
        if " " in selector:
            return " ".join(self.classes) == selector
        return selector in self.classes

    def iter(self):
        """This element's descendants in document order (not itself)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                if node.children:
                    stack.extend(reversed(node.children))

    def find(self, tag: str | None = None, cls: str | None = None):
        for el in self.iter():
            if (tag is None or el.tag == tag) and (cls is None or el.has_class(cls)):
                return el
        return None

    def find_all(self, tag: str | None = None, cls: str | None = None):
        return [
            el
            for el in self.iter()
            if (tag is None or el.tag == tag) and (cls is None or el.has_class(cls))
        ]

    def strings(self):
        """Text strings below this element, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in NON_TEXT_ELEMENTS and node.children:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text joined as is."""
        return "".join(self.strings())

    def stripped_text(self) -> str:
        """Each text string stripped of white space, joined with no separator."""
        return "".join(s.strip() for s in self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]
        self.open_counts: dict[str, int] = {}
        self.split_text = True

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, void=tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, void=True)

    def _open(self, tag, attrs, void):
        values = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        el = Element(tag, values)
        self.stack[-1].children.append(el)
        self.split_text = True
        if not void:
            self.stack.append(el)
            self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag):
        self.split_text = True
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            el = self.stack.pop()
            self.open_counts[el.tag] -= 1
            if el.tag == tag:
                break

    def handle_data(self, data):
        children = self.stack[-1].children
        if not self.split_text and children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)
        self.split_text = False

    def handle_comment(self, data):
        self.split_text = True

    def handle_decl(self, decl):
        self.split_text = True

    def handle_pi(self, data):
        self.split_text = True

    def unknown_decl(self, data):
        self.split_text = True

    def parse_marked_section(self, i, report=1):
        """A section of an unknown kind, like ``<![x[y]]>``, is a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def parse(html: str) -> Element:
    """Element tree of a whole page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def count_text(el: Element) -> str:
    """Listing-count text of a count element: dots removed, then stripped."""
    return el.text().replace(".", "").strip()


def article_fields(article: Element) -> tuple:
    """(id, price, title, detail, tags) of one listing article.

    A missing price span, link or title attribute gives None; a missing
    detail or tag box gives an empty list.
    """
    price_el = article.find("span", PRICE_SPAN_CLASS)
    link = article.find("a", LINK_CLASS)
    detail_box = article.find("div", DETAIL_BOX_CLASS)
    tag_box = article.find("div", TAG_BOX_CLASS)
    return (
        article.attrs.get(ARTICLE_ID_ATTR),
        None if price_el is None else price_el.stripped_text(),
        None if link is None else link.attrs.get("title"),
        []
        if detail_box is None
        else [s.stripped_text() for s in detail_box.find_all("span", DETAIL_SPAN_CLASS)],
        []
        if tag_box is None
        else [s.stripped_text() for s in tag_box.find_all("span", TAG_SPAN_CLASS)],
    )


def scan(html: str | None) -> dict:
    """Everything the jobs read from one page, from a single parse.

    Keys: count_texts (None for a NULL page), has_article, has_detail,
    has_container, n_articles (None without a container) and items (None
    without a container; one dict per article of the first container, in
    document order, with its 1-based position).
    """
    if html is None:
        return {
            "count_texts": None,
            "has_article": False,
            "has_detail": False,
            "has_container": False,
            "n_articles": None,
            "items": None,
        }
    root = parse(html)
    count_texts = []
    has_article = False
    has_detail = False
    container = None
    for el in root.iter():
        if el.has_class(COUNT_CLASS):
            count_texts.append(count_text(el))
        if el.tag == ARTICLE_TAG and ARTICLE_ID_ATTR in el.attrs:
            has_article = True
        if el.tag == "span" and el.has_class(DETAIL_SPAN_CLASS):
            has_detail = True
        if container is None and el.has_class(CONTAINER_CLASS):
            container = el
    items = None
    n_articles = None
    if container is not None:
        articles = [
            el for el in container.iter() if el.tag == ARTICLE_TAG and ARTICLE_ID_ATTR in el.attrs
        ]
        n_articles = len(articles)
        items = []
        for pos, art in enumerate(articles, start=1):
            lid, price, title, detail, tags = article_fields(art)
            items.append(
                {
                    "position": pos,
                    "id": lid,
                    "price": price,
                    "title": title,
                    "detail": detail,
                    "tags": tags,
                }
            )
    return {
        "count_texts": count_texts,
        "has_article": has_article,
        "has_detail": has_detail,
        "has_container": container is not None,
        "n_articles": n_articles,
        "items": items,
    }
