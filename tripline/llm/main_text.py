"""The article text of web pages, found by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, less with each step outwards.  Elements lose points
for the share of their text that is in links.  The best one is in the
article; what is around it stays if it reads like a part of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments and declarations, or a tag with its attributes; quotes may hold ">".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']*(?:"[^"]*"|'[^']*'))*[^>"']*|[^>]*)(?:>|\Z)""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style title textarea noscript iframe noembed noframes xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_ELEMENTS = HEADINGS | frozenset("p pre blockquote ul ol dl table figure".split())
#: An opening tag ends these open elements, unless one of the limits lies between.
ENDED_BY = {
    **dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                    "header hr main menu nav ol p pre section table ul".split(), ("p", "button table td th")),
    "li": ("li p", "ul ol menu"), "dt": ("dt dd p", "dl"), "dd": ("dt dd p", "dl"), "option": ("option", "select"),
    "tr": ("tr td th p", "table"), "td": ("td th p", "tr table"), "th": ("td th p", "tr table"),
}
ENDED_BY = {tag: (frozenset(ends.split()), frozenset(limits.split())) for tag, (ends, limits) in ENDED_BY.items()}

NOT_ARTICLE = frozenset("head nav aside footer form button dialog menu".split())
#: Words in names of elements around the article.
NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification pagination popup promo "
    "promotion recommended related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split())
HEADER_NAMES = frozenset(("header", "masthead"))
#: Elements whose text is never shown as such.
UNSEEN = frozenset("select object svg canvas template".split())
#: These can be longer than the article, so their length doesn't make them one while there is other prose.
LONG_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus footer gdpr replies respond "
    "sponsor sponsored".split())
#: Characters outside links that make a block a paragraph.
PARAGRAPH = 25
STATE_WORDS = frozenset(("has", "with", "no", "without"))
#: Words in ids that tell what an element is for in the layout, not what it is about.
LAYOUT_WORDS = frozenset("area bar block body box column container content group inner item items left link links list main module outer panel "
                         "right row section slot top bottom wrap wrapper".split())


def _role(tag: str, attributes: str) -> str:
    """How an element relates to the article by its tag and names; empty if they don't tell.

    It is ``unseen``, ``out`` of the article, ``long`` (out, and maybe longer
    than the article), a ``widget``, as page builders call any block, a
    ``header``, of which only headings stay, or ``open`` where an id such as
    ``notice-period`` may be made from the title of a section.  Headings go by
    what is around them.
    """
    if tag in UNSEEN:
        return "unseen"
    names, of_id = set(), set()
    if attributes and tag not in ("html", "body", "article", "main"):
        if HIDDEN.search(attributes):
            return "unseen"
        for value in NAMED.finditer(attributes):
            words = [w.lower() for w in WORD.findall(value[1] or value[2] or value[3] or "")]
            words = {w for before, w in zip(["", *words], words, strict=False) if before not in STATE_WORDS}
            if value[0][:2].lower() == "id":
                of_id = words
            else:
                names |= words
    if tag in HEADINGS:
        return ""
    if tag not in NOT_ARTICLE and of_id - NOT_ARTICLE_NAMES - LAYOUT_WORDS and of_id & NOT_ARTICLE_NAMES and not (names | of_id) & LONG_NAMES and (
            not names & NOT_ARTICLE_NAMES):
        return "open"
    names |= of_id
    if tag == "footer" or names & LONG_NAMES:
        return "long"
    if tag in NOT_ARTICLE or names & NOT_ARTICLE_NAMES:
        return "widget" if tag not in NOT_ARTICLE and names & NOT_ARTICLE_NAMES == {"widget"} else "out"
    return "header" if tag == "header" or names & HEADER_NAMES else ""


class Page:
    """Elements of a page in order, and its texts with the block each belongs to."""

    def __init__(self, html: str):
        self.tags, self.parents, self.roles, self.unseen, self.in_link = [""], [0], [""], [False], [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        self._read(html)
        if any(self.roles):
            self._judge_sections()
            self._free_wrappers()
            out = self._out()
            self.texts = [t for t in self.texts if not out[t[0]]]

    def _read(self, html: str) -> None:
        open_elements, at = [0], 0
        while match := MARKUP.search(html, at):
            self._text(open_elements[-1], html[at:match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if tag not in INLINE:
                self.block += 1
            if match[1]:
                self._close(open_elements, tag)
                continue
            if tag == "br":
                self._text(open_elements[-1], " ")
            self._end_implied(open_elements, tag)
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            elif tag not in VOID:
                self._open(open_elements, tag, match[3])
        self._text(open_elements[-1], html[at:])

    def _text(self, element: int, text: str) -> None:
        if text and not self.unseen[element]:
            self.texts.append((element, self.block, text))

    def _open(self, open_elements: list[int], tag: str, attributes: str) -> None:
        parent = open_elements[-1]
        role = _role(tag, attributes)
        self.tags.append(tag)
        self.parents.append(parent)
        self.roles.append(role)
        self.unseen.append(self.unseen[parent] or role == "unseen")
        self.in_link.append(self.in_link[parent] or tag == "a")
        open_elements.append(len(self.tags) - 1)

    def _out(self) -> list[bool]:
        """Whether each element is out of the article by its role or that of one around it."""
        out, headers = [False], [False]
        for tag, parent, role in zip(self.tags[1:], self.parents[1:], self.roles[1:], strict=True):
            header = role == "header" or headers[parent] and tag not in HEADINGS
            out.append(out[parent] and not (headers[parent] and tag in HEADINGS) or role not in ("", "header") or header)
            headers.append(header)
        return out

    def _judge_sections(self) -> None:
        """Sections that may be named after their title stay in an article if they hold more prose than links."""
        if "open" not in self.roles:
            return
        prose, linked, stated = self.prose(), [0] * len(self.tags), [False] * len(self.tags)
        for element, _, text in self.texts:
            linked[element] += len(text.strip()) * self.in_link[element]
        for i in range(len(self.tags) - 1, 0, -1):
            prose[self.parents[i]] += prose[i]
            linked[self.parents[i]] += linked[i]
        for i in range(1, len(self.tags)):
            stated[i] = stated[self.parents[i]] or self.tags[i] in ("article", "main")
            if self.roles[i] == "open":
                self.roles[i] = "" if stated[i] and prose[i] > linked[i] else "out"

    def prose(self) -> list[int]:
        """Characters outside links in the paragraphs that begin directly in each element."""
        held = [0] * len(self.tags)
        for _, block in groupby(self.texts, key=itemgetter(1)):
            block = list(block)
            length = sum(len(text.strip()) for element, _, text in block if not self.in_link[element])
            held[block[0][0]] += length if length >= PARAGRAPH else 0
        return held

    def _free_wrappers(self) -> None:
        """Clear the roles of elements that hold most of the page's prose: they are around the article, not beside it.

        If an ``article`` or ``main`` with text is free already, only elements in it can be such.
        """
        n, parents, roles, out = len(self.tags), self.parents, self.roles, self._out()
        own, long, titled = self.prose(), [False] * n, [tag in ("h1", "main") for tag in self.tags]
        for i in range(n - 1, 0, -1):
            titled[parents[i]] |= titled[i]
        for i in range(1, n):
            long[i] = long[parents[i]] or roles[i] == "long" and not titled[i]
        if not all(out[element] or text.isspace() for element, _, text in self.texts) or any(
                o for o, is_long in zip(own, long, strict=True) if not is_long):
            own = [0 if is_long else o for o, is_long in zip(own, long, strict=True)]
        held, has_text = own[:], [False] * n
        for element, _, text in self.texts:
            has_text[element] |= not out[element] and not text.isspace()
        for i in range(n - 1, 0, -1):
            held[parents[i]] += held[i]
            has_text[parents[i]] |= has_text[i]
        stated = [tag in ("article", "main") and has_text[i] and not out[i] for i, tag in enumerate(self.tags)]
        inside = [not any(stated)] * n
        for i in range(1, n):
            inside[i] |= inside[parents[i]] or stated[i]
            if inside[i] and roles[i] != "unseen" and 2 * held[i] > held[0]:
                roles[i] = ""
        # Many widgets can hold an article together.
        blocked, in_widgets = [False] * n, [False] * n
        for i in range(1, n):
            blocked[i] = blocked[parents[i]] or roles[i] not in ("", "widget")
            in_widgets[i] = in_widgets[parents[i]] or roles[i] == "widget" and inside[i]
        if 2 * sum(o for o, b, w in zip(own, blocked, in_widgets, strict=True) if w and not b) > held[0]:
            self.roles = ["" if role == "widget" and inside[i] else role for i, role in enumerate(roles)]

    def _close(self, open_elements: list[int], tag: str) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if self.tags[open_elements[i]] == tag:
                del open_elements[i:]
                return
            if tag in INLINE and self.tags[open_elements[i]] not in INLINE:
                return

    def _end_implied(self, open_elements: list[int], tag: str) -> None:
        ended, limits = ENDED_BY.get(tag, ((), ()))
        for i in range(len(open_elements) - 1, 0, -1) if ended else ():
            open_tag = self.tags[open_elements[i]]
            if open_tag in limits:
                return
            if open_tag in ended:
                del open_elements[i:]
            if open_tag not in INLINE:
                return


def _blocks(texts: list[tuple[int, int, str]]) -> Iterator[tuple[int, str]]:
    """First element and text of every block, with references decoded and white space joined."""
    at = 0
    while at < len(texts):
        end = at
        while end < len(texts) and texts[end][1] == texts[at][1]:
            end += 1
        text = " ".join(unescape("".join(t for _, _, t in texts[at:end])).split())
        if text:
            yield texts[at][0], text
        at = end


def _article(page: Page) -> list[bool]:
    """Whether each element is in the article.

    An ``article`` element around the best-scored one holds it, with siblings
    that read like a part of it; much shorter articles beside it are teasers.
    If it has no title, the one before it in the same part of the page is its.
    Without an ``article``, the article is all of ``main``,
    or of the page, but for elements beside the best one that are mostly links.
    """
    size, linked, points = ([0.0] * len(page.tags) for _ in range(3))
    for element, _, text in page.texts:
        length = len(text.strip())
        size[element] += length
        linked[element] += length * page.in_link[element]
    for i in range(len(page.tags) - 1, 0, -1):
        size[page.parents[i]] += size[i]
        linked[page.parents[i]] += linked[i]
    for element, text in _blocks(page.texts):
        while page.tags[element] in INLINE or page.tags[element] in TEXT_ELEMENTS:
            element = page.parents[element]
        step = 1
        while True:
            points[element] += (1 + text.count(",") + min(len(text) / 100, 3)) / step
            if not element:
                break
            element, step = page.parents[element], step + 1
    density = [b / a if a else 0.0 for a, b in zip(size, linked, strict=True)]
    score = [p * (1 - d) for p, d in zip(points, density, strict=True)]
    best = max(range(len(score)), key=lambda i: (score[i], i))
    around = best
    while around and page.tags[around] != "article":
        around = page.parents[around]
    inside = [False] * len(page.tags)
    if not around:
        prose, path, top = page.prose(), {0}, best
        for i in range(len(prose) - 1, 0, -1):
            prose[page.parents[i]] += prose[i]
        while top:
            path.add(top)
            if page.tags[top] == "main":
                break
            top = page.parents[top]
        in_best = [i == best for i in range(len(inside))]
        inside[top] = True
        for i in range(top + 1, len(inside)):
            in_best[i] |= in_best[page.parents[i]]
            links = density[i] >= 0.5 and not prose[i] and page.tags[i] not in INLINE
            inside[i] = inside[page.parents[i]] and (in_best[i] or i in path or not links)
        return inside
    best = around
    kept = {best} | {i for i in range(1, len(page.tags)) if page.parents[i] == page.parents[best] and density[i] < 0.5
              and (page.tags[i] in TEXT_ELEMENTS or score[i] >= 0.2 * score[best])}
    container, beside = page.parents[best], [False] * len(page.tags)
    beside[container] = page.tags[container] not in ("", "html", "body")
    title = 0
    for i in range(len(inside)):
        inside[i] = i in kept or inside[page.parents[i]]
        beside[i] |= beside[page.parents[i]]
        title = i if page.tags[i] == "h1" and beside[i] and i < best else title
    if title and not any(tag == "h1" and i for tag, i in zip(page.tags, inside, strict=True)):
        for i in range(title, best):
            inside[i] |= i == title or inside[page.parents[i]]
    return inside


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if it has none.

    Menus, headers but for their headings, footers, side columns, notices,
    adverts, forms, scripts, reader comments and hidden elements are left
    out, unless they hold most of the page's prose and so the article itself.
    That goes for an article's own header too: an introduction in it is left
    out with the author's name.  Character references are decoded.
    """
    page = Page(html or "")
    if not page.texts:
        return ""
    inside = _article(page)
    return "\n".join(text for _, text in _blocks([t for t in page.texts if inside[t[0]]]))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The columns of ``pages`` without the page itself, and its ``text`` and ``n_chars``.

    One row per page, repeated ones included; null and empty pages have an
    empty text.  Columns named like the new ones are replaced.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(h.as_py()) for h in column], pa.string())

    text = F.arrow_udf(run, "string").asNondeterministic()(html_col)
    others = [pages[c] for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*others, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
