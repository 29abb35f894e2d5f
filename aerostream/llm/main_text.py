"""Extract the article of web pages by learning the template of each host.

A page is read as a tree of blocks.  Neighbouring paragraphs or list entries
are one flow of text and count as one node; all other elements are nodes of
their own.  Per host, a page with the most frequent tree is the reference, and
simple tree matching aligns every page to it.  Over all different pages of the
host, a text that most of them have at the same node is template, and so is a
node that consists of links; nodes with varying text are slots for content.
Where ``<article>`` or ``<main>`` hold most of the text on the pages that have a
node, this node is no content if it lies outside.  Elements that HTML or common
class names mark as menus, adverts, forms, comments and the like are template on
every page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.llm.tables import stored, table

#: Fewest different pages of a host from which a node's constancy says anything.
EVIDENCE = 8
#: Of more than twice as many neighbours with one tag, those between the first and the last so many are one node.
EDGE = 16
#: Elements further down belong to the node at this depth.
DEPTH = 100
#: Size of the learnt templates, in bytes, up to which every executor gets a copy.
SMALL = 32 << 20

#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "select", "textarea", "button"}
#: Elements that hold something else than the article.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Parts of class names, ids and roles that mark such elements where the page uses plain blocks.
MARKS = re.compile(
    r"(^|[\s_-])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|masthead|menu|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor(ed)?|subscribe|toolbar|widget)($|[\s_-])", re.I)
#: Elements that run within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: A new element of these kinds ends an open one of the same kind.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A new element of these kinds ends an open paragraph.
ENDING_P = HEADINGS | {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form",
                       "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Neighbours of these kinds are one flow of text.
FLOWING = {"p", "li", "dt", "dd"}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
QUOTED = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*')")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)


class Block(NamedTuple):
    path: tuple[str, ...]
    elements: tuple[int, ...]  # tells the elements of the path from others with the same tag
    text: str
    linked: int  # characters inside links

    @property
    def marked(self) -> bool:
        """Whether the page says that this is part of its article."""
        return "article" in self.path or "main" in self.path


def _ends(tag: str, last: str) -> bool:
    """Whether a new element ends the one opened last, whose end tag may be left out."""
    return tag == last and tag in SELF_ENDING or last == "p" and tag in ENDING_P


def _left_out(tag: str, attributes: str, open_: list[str]) -> bool:
    """Whether an element is never part of an article: by its kind, or by the names that the page gives it."""
    if tag in SKIPPED or tag in ASIDE or tag == "header" and not {"article", "main"} & set(open_):
        return True
    if HIDDEN.search(QUOTED.sub("", attributes)):
        return True
    if tag in HEADINGS or tag in ("html", "body", "main", "article") or "=" not in attributes:
        return False  # a heading's id names its subject
    return bool(MARKS.search(" ".join("".join(m) for m in ATTRIBUTE.findall(attributes))))


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without the elements that are never part of an article."""
    found: list[Block] = []
    open_: list[str] = []  # block elements
    elements: list[int] = []  # where each of them starts
    text: list[str] = []
    links = linked = at = 0
    outside: list[str] = []  # a left-out element and the block elements open inside it

    def close() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            found.append(Block(tuple(open_), tuple(elements), words, min(linked, len(words))))
        text.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw and not outside:
            raw = html.unescape(raw) if "&" in raw else raw
            text.append(raw)
            if links:
                linked += len(raw)

    while match := TOKEN.search(page, at):
        say(page[at:match.start()])
        at = match.end()
        end, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3) or ""
        if not tag:
            continue
        if outside:
            if end and tag in outside:
                while outside.pop() != tag:
                    pass
                continue
            if end and tag in open_:
                outside.clear()  # the element around it ends
            elif not end and _ends(tag, outside[-1]):
                outside.pop()
            if outside:
                if not end and tag not in INLINE and tag not in VOID and not attributes.endswith("/"):
                    outside.append(tag)
                continue
        if not end and tag in ("script", "style", "textarea", "title"):
            ending = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = ending.end() if ending else len(page)
            continue
        if tag == "br":
            text.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if end else 1))
        elif end:
            if tag in open_:
                close()
                while open_.pop() != tag:
                    pass
                del elements[len(open_):]
                links = 0
        else:
            close()
            if open_ and _ends(tag, open_[-1]):
                open_.pop()
                elements.pop()
            if tag not in VOID and _left_out(tag, attributes, open_):
                outside.append(tag)
            elif tag not in VOID:
                open_.append(tag)
                elements.append(at)
    say(page[at:])
    close()
    return found


class Node(NamedTuple):
    """A node of a page's tree, with the numbers of the blocks that are its own text."""
    tag: str
    children: list[Node]
    blocks: list[int]
    elements: list[int]
    mark: str = ""  # tells its own text from others


def _narrow(children: list[Node]) -> list[Node]:
    """The nodes with the middle of each long run of one tag as a single node."""
    found = []
    for tag, run in groupby(children, key=lambda n: n.tag):
        run = list(run)
        if len(run) > 2 * EDGE + 1:
            middle = run[EDGE:-EDGE]
            run[EDGE:-EDGE] = [Node(tag, [c for n in middle for c in n.children], [b for n in middle for b in n.blocks], [])]
        found += [n._replace(children=_narrow(n.children)) for n in run]
    return found


def tree(found: list[Block]) -> Node:
    root = Node("", [], [], [])
    for i, block in enumerate(found):
        node = root
        for tag, element in zip(block.path[:DEPTH], block.elements, strict=False):
            tag = re.sub(r"[()|]", "", tag)
            last = node.children[-1] if node.children else None
            if last is None or last.tag != tag or last.elements[-1] != element and tag not in FLOWING:
                last = Node(tag, [], [], [])
                node.children.append(last)
            last.elements.append(element)
            node = last
        node.blocks.append(i)
    return root._replace(children=_narrow(root.children))


def outline(node: Node, found: list[Block] | None = None) -> str:
    """The tree as text; with the page's blocks, each node also has the mark of its own text."""
    mark = f"|{_mark([found[k] for k in node.blocks]):x}" if found and node.blocks else ""
    return f"{node.tag}{mark}({''.join(outline(c, found) for c in node.children)})"


def preorder(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from preorder(child)


def parse_outline(text: str) -> Node:
    stack = [Node("", [], [], [])]
    for label, sign in re.findall(r"([^()]*)([()])", text):
        if sign == "(":
            tag, _, mark = label.partition("|")
            node = Node(tag, [], [], [], mark)
            stack[-1].children.append(node)
            stack.append(node)
        else:
            stack.pop()
    return stack[0].children[0]


def align(a: Node, b: Node) -> dict[int, int]:
    """Simple tree matching: pairs of preorder positions of the largest top-down match that keeps the order of siblings.

    A pair with equal text counts twice.
    """
    numbers = {id(n): i for side in (a, b) for i, n in enumerate(preorder(side))}

    def match(x: Node, y: Node) -> tuple[int, tuple]:
        """Size of the match, and its pairs as a chain of parts."""
        before = [(0, ())] * (len(y.children) + 1)
        for p in x.children if y.children else ():
            row = [(0, ())]
            for j, q in enumerate(y.children, 1):
                best = before[j] if before[j][0] >= row[-1][0] else row[-1]
                if p.tag == q.tag:
                    n, pairs = match(p, q)
                    if before[j - 1][0] + n > best[0]:
                        best = before[j - 1][0] + n, (before[j - 1][1], pairs)
                row.append(best)
            before = row
        n, pairs = before[-1]
        return n + 1 + (x.mark != "" and x.mark == y.mark), (pairs, (numbers[id(x)], numbers[id(y)]))

    found, parts = {}, [match(a, b)[1]] if a.tag == b.tag else []
    while parts:
        part = parts.pop()
        if part and isinstance(part[0], int):
            found[part[0]] = part[1]
        else:
            parts += part
    return found


HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


#: Each page's tree, and for each of its nodes the characters of text, those in links, and whether it is marked as article.
TREES = pa.schema([("host", pa.string()), ("shape", pa.int64()), ("page", pa.string()), ("chars", pa.list_(pa.int64())),
                   ("linked", pa.list_(pa.int64())), ("marked", pa.list_(pa.bool_()))])
#: Sums over pages for every node of the reference.  ``same`` counts the pages with the reference's text there; ``inside``
#: and ``outside`` are the characters in and around the marked articles of the pages that have text there.
SUMS = ["pages", "same", "chars", "linked", "inside", "outside"]


def _mark(found: list[Block]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(b.text for b in found)) >> 1


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            if found := blocks(page or ""):
                root = tree(found)
                said = [[found[k] for k in node.blocks] for node in preorder(root)]
                rows.append((host, xxhash.xxh3_64_intdigest(outline(root)) >> 1, outline(root, found), [sum(len(b.text) for b in own) for own in said],
                             [sum(b.linked for b in own) for own in said], [any(b.marked for b in own) for own in said]))
        yield pa.RecordBatch.from_pylist([dict(zip(TREES.names, r, strict=True)) for r in rows], schema=TREES)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each batch."""
    parse = lru_cache(maxsize=64)(parse_outline)
    for batch in batches:
        sums: dict[tuple, list] = {}
        for r in batch.to_pylist():
            page, reference = parse_outline(r["page"]), parse(r["reference"])
            marks, wanted = [n.mark for n in preorder(page)], [n.mark for n in preorder(reference)]
            plain = [c - n for c, n in zip(r["chars"], r["linked"], strict=True)]
            inside = sum(n for n, m in zip(plain, r["marked"], strict=True) if m)
            outside = sum(plain) - inside if inside else 0
            for node, slot in align(page, reference).items():
                if r["chars"][node]:
                    new = 1, marks[node] == wanted[slot], r["chars"][node], r["linked"][node], inside, outside
                    sums[r["host"], slot] = [a + b for a, b in zip(sums.get((r["host"], slot), [0] * len(new)), new, strict=True)]
        columns = zip(*[(*k, *v) for k, v in sums.items()], strict=True) if sums else [[]] * (2 + len(SUMS))
        kinds = pa.string(), pa.int32(), *[pa.int64()] * len(SUMS)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "slot", *SUMS])


def _small(df: DataFrame) -> DataFrame:
    """The templates, sent to every executor if they are small."""
    size = df.agg(F.sum(F.length("reference"))).first()[0] or 0
    return F.broadcast(df) if size <= SMALL else df


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host, its reference page and what is no content there: ``host, reference, constant, links, beside``.

    The last three list nodes: those whose text is template, those that consist
    of links, and those that are no content on pages that mark their article.
    """
    trees = stored(pages.select("host", "html").where("host <> ''").mapInArrow(
        _trees, "host string, shape long, page string, chars array<long>, linked array<long>, marked array<boolean>").distinct())
    shapes = trees.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.min("page").alias("page"))
    references = stored(shapes.groupBy("host").agg(F.max_by("page", F.struct("n", "shape")).alias("reference")))
    learnt = (trees.join(_small(references), "host").mapInArrow(_slots, "host string, slot int, " + ", ".join(f"{c} long" for c in SUMS))
              .groupBy("host", "slot").agg(*[F.sum(c).alias(c) for c in SUMS]))
    constant = (F.col("same") >= EVIDENCE) & (F.col("same") * 2 > F.col("pages"))
    kinds = {"constant": constant, "links": F.col("linked") * 2 > F.col("chars"), "beside": F.col("inside") >= F.col("outside")}
    nodes = learnt.groupBy("host").agg(*[F.collect_list(F.when(is_so, F.col("slot"))).alias(kind) for kind, is_so in kinds.items()])
    return references.join(nodes, "host")


def content(found: list[Block], template: dict | None) -> list[Block]:
    """The blocks of the page's article; without a template, the page's own marks decide."""
    root = tree(found)
    nodes = list(preorder(root))
    slots: dict[int, int] = {}
    if template:
        page = parse_outline(outline(root, found))
        slots = align(page, template["tree"])
        marks = [n.mark for n in preorder(page)]
        gone = {i for i, j in slots.items() if j in template["links"] or j in template["constant"] and marks[i] == template["marks"][j]}
        left_out = {k for i in gone for k in nodes[i].blocks}
    else:
        left_out = set()
    inside = sum(len(b.text) - b.linked for k, b in enumerate(found) if b.marked and k not in left_out)
    outside = sum(len(b.text) - b.linked for k, b in enumerate(found) if not b.marked and k not in left_out)
    if inside:
        for i, node in enumerate(nodes):
            if slots[i] in template["beside"] if i in slots else inside >= outside:
                left_out.update(k for k in node.blocks if not found[k].marked)
    return [b for k, b in enumerate(found) if k not in left_out]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=64)
    def parsed(reference: str) -> tuple[Node, list[str]]:
        root = parse_outline(reference)
        return root, [n.mark for n in preorder(root)]

    for batch in batches:
        texts = []
        for page, known in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True):
            if known and known["reference"]:
                known["tree"], known["marks"] = parsed(known["reference"])
            else:
                known = None
            texts.append(" ".join(b.text for b in content(blocks(page or ""), known)))
        yield batch.drop_columns(["html", "template"]).append_column("text", pa.array(texts, pa.string()))


def main_text(pages: DataFrame) -> DataFrame:
    """All pages with their columns, ``text`` in place of ``html``.

    ``pages`` has ``url`` and ``html``.  White space inside a block becomes one
    space, and blocks follow each other in page order with a space between.
    Null and empty pages have an empty text.  Pages without a host in their
    address are read by their own marks alone.  Repeated rows all stay.
    """
    rows = pages.drop("text", "host", "template").withColumn("host", F.lower(F.regexp_extract("url", HOST, 1)))
    known = _small(stored(host_templates(rows))).select(
        F.col("host").alias("_host"), F.struct("reference", "constant", "links", "beside").alias("template"))
    joined = rows.join(known, F.col("host") == F.col("_host"), "left").drop("host", "_host")
    schema = pages.drop("text", "host", "template", "html").schema.add("text", "string")
    return joined.mapInArrow(_extract, schema)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
