"""Main text of web pages by templates that are learnt from each site's own pages."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from podium.llm.rows import append_columns, row_batches

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())  # end where the next block of their kind begins
# Elements that hold no article text.
APART = frozenset(
    "aside button canvas datalist dialog footer head iframe label legend menu nav noscript object script select style "
    "svg template textarea".split()
)
ARTICLE = frozenset(["article", "main"])
# Words in class, id and role that name such elements.
NAMED_APART = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|"
    r"subscribe|menu|nav|navbar|navigation|breadcrumbs?|sidebar|widget|footer|contentinfo|complementary|comments?|"
    r"disqus|replies|related|recommended|share|sharing|social|pagination|pager|login|search|hidden)(?![a-z])"
)
HEADER = re.compile(r"(?<![a-z])(header|masthead)(?![a-z])")  # a page's header, unless it is in an article
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
DEPTH = 60  # elements below this level count as part of the one at it
PARTS = 64  # of a site's pages, which may be in different tasks
PAGES = 3  # pages that must agree before a text counts as part of the template
SHARE = 0.5  # of the site's pages that must have it, too
RARE = 16  # slots that fewer than one page in so many has are dropped from a large template


@dataclass
class Slot:
    """A place in a page or template. Siblings of the same kind fill one slot."""

    mark: str
    pages: int = 1
    digest: int | None = 0  # of its own text; nothing if pages differ
    chars: int = 0
    link_chars: int = 0
    elements: int = 0
    below: list[Slot] = field(default_factory=list)

    def pack(self) -> list:
        return [self.mark, self.pages, self.digest, self.chars, self.link_chars, self.elements, [s.pack() for s in self.below]]

    def add(self, digest: int, chars: int, link_chars: int, elements: int) -> None:
        """Add what the slot holds on one more page."""
        self.pages += 1
        self.digest = self.digest if self.digest == digest else None
        self.chars += chars
        self.link_chars += link_chars
        self.elements += elements

    @staticmethod
    def unpack(packed: list) -> Slot:
        return Slot(*packed[:6], [Slot.unpack(p) for p in packed[6]])


class Page(HTMLParser):
    """Slots of a page, and its blocks of text with the number of their slot."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.slots, self.parents = [Slot("")], [-1]
        self.places: dict[tuple[int, str], int] = {}
        self.open = [("", 0)]
        self.runs: list[tuple[int, list[str]]] = []
        self.same_block = self.in_link = False
        self.feed(html)
        self.close()
        self.blocks = []
        for slot, run in self.runs:
            if text := " ".join("".join(run).split()):
                self.blocks.append((slot, text))
                self.slots[slot].chars += len(text)
                self.slots[slot].digest = crc32(text.encode("utf-8", "replace"), self.slots[slot].digest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            return
        if tag == "br":
            self.handle_data(" ")
            return
        self.same_block = self.in_link = False
        if tag in VOID:
            return
        if (self.open[-1][0] == "p" and tag != "label") or (tag in CLOSED_BY_NEXT and self.open[-1][0] == tag):
            self.open.pop()
        names = {k: v or "" for k, v in attrs}
        mark = " ".join([tag, *(names[k] for k in ("class", "id", "role") if names.get(k))])
        if "hidden" in names or names.get("aria-hidden") == "true" or HIDDEN.search(names.get("style", "")):
            mark += " hidden"
        mark = re.sub(r"\d+", "0", " ".join(mark.lower().split()))  # a line of its own in shape()
        parent = self.open[-1][1]
        if len(self.open) > DEPTH:
            place = parent
        elif (place := self.places.get((parent, mark))) is None:
            place = self.places[parent, mark] = len(self.slots)
            self.slots.append(Slot(mark))
            self.parents.append(parent)
            self.slots[parent].below.append(self.slots[-1])
        self.slots[place].elements += 1
        self.open.append((tag, place))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        self.same_block = self.in_link = False
        for level in range(len(self.open) - 1, 0, -1):
            if self.open[level][0] == tag:
                del self.open[level:]
                break

    def handle_data(self, data: str) -> None:
        if not self.same_block:
            self.runs.append((self.open[-1][1], []))
            self.same_block = True
        self.runs[-1][1].append(data)
        if self.in_link:
            self.slots[self.open[-1][1]].link_chars += len(data.strip())

    def shape(self) -> str:
        """The same for all pages with the same slots."""
        return "\n".join(f"{parent} {slot.mark}" for parent, slot in zip(self.parents, self.slots))

    def story(self) -> str:
        """The same for pages that tell the same story, whatever stands around it.

        They have the same title or main heading and the same longest text. Pages without
        a title are alike only if all their text outside of named menus, adverts and the
        like is the same.
        """
        apart, headings, texts = [False], [], []
        for slot, parent in zip(self.slots[1:], self.parents[1:]):
            tag, _, names = slot.mark.partition(" ")
            if slot.chars and (tag == "h1" and not apart[parent] or tag == "title" and self.slots[parent].mark.startswith("head")):
                headings.append(slot.digest)
            named = bool(NAMED_APART.search(names)) and tag not in ("html", "body", "main")
            apart.append(apart[parent] or tag in APART or named)
            if slot.chars and not apart[-1]:
                texts.append((slot.chars, slot.digest))
        return json.dumps([headings, max(texts, default=None)] if headings else texts)

    def fill(self) -> list[int]:
        """What the slots hold; with the shape, the same for all copies of a page."""
        return [n for slot in self.slots for n in (slot.digest, slot.chars, slot.link_chars, slot.elements)]


def slots_of(shape: str) -> list[Slot]:
    """Empty slots of the pages with this shape, in page order."""
    slots: list[Slot] = []
    for line in shape.split("\n"):
        parent, _, mark = line.partition(" ")
        slots.append(Slot(mark))
        if len(slots) > 1:
            slots[int(parent)].below.append(slots[-1])
    return slots


def align(left: list[Slot], right: list[Slot]) -> tuple[int, list[tuple[int | None, int | None]]]:
    """Simple tree matching of two rows of siblings: most slots matched in order, and the pairs of siblings."""
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    alike = {}
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if a.mark == b.mark:
                alike[i, j] = 1 + align(a.below, b.below)[0]
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + alike.get((i, j), 0))
    pairs, i, j = [], len(left), len(right)
    while i or j:
        if i and j and (i - 1, j - 1) in alike and best[i][j] == best[i - 1][j - 1] + alike[i - 1, j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((i, None))
        else:
            j -= 1
            pairs.append((None, j))
    return best[-1][-1], pairs[::-1]


def merge(template: Slot, other: Slot) -> Slot:
    """One template for the pages of both: text on which they differ is no longer constant."""
    below = [
        merge(template.below[i], other.below[j]) if i is not None and j is not None
        else template.below[i] if i is not None else other.below[j]
        for i, j in align(template.below, other.below)[1]
    ]
    same = template.digest if template.digest == other.digest else None
    chars, link_chars = template.chars + other.chars, template.link_chars + other.link_chars
    elements = template.elements + other.elements
    return Slot(template.mark, template.pages + other.pages, same, chars, link_chars, elements, below)


def trim(template: Slot) -> Slot:
    """The template without slots that only few of its pages have, such as those with an id of their own.

    These can't hold text that a large share of the site repeats, and would make the template grow with every page.
    """
    def keep(slot: Slot) -> None:
        slot.below = [s for s in slot.below if RARE * s.pages >= template.pages]
        for s in slot.below:
            keep(s)

    keep(template)
    return template


class Templates(dict[str, Slot]):
    """Templates by site. Each is trimmed whenever it has gained some pages, so its size stays bounded."""

    def __init__(self) -> None:
        self.trimmed: dict[str, int] = {}

    def learn(self, site: str, page: Slot) -> None:
        self[site] = merge(self[site], page) if site in self else page
        if self[site].pages >= self.trimmed.get(site, 0) + 2 * RARE:
            self[site] = trim(self[site])
            self.trimmed[site] = self[site].pages


@dataclass(eq=False)
class Region:
    """The part of a page in one kind of article element or form, without those in it; or what is in none."""

    tag: str
    around: Region | None
    doubtful: bool  # a form, or named as comments, related pages and the like, or among them
    elements: float = 1.0  # on a page, on average
    chars: float = 0.0  # of its varying text on a page, on average
    slots: list[Slot] = field(default_factory=list)


def article_slots(page: Slot, template: Slot) -> set[int]:
    """Which slots of a page (by ``id``) hold its article.

    Text that is the same on a large share of the site's pages never does, nor do
    elements named as menus, adverts and the like, nor lists of links outside
    articles. The rest is weighed by region: an article element marks the main text
    if it holds more than the rest of the page, while teasers and comments, which
    are article elements too, hold less than the text they accompany. A form's text
    counts only if the form holds more than any other region, as where it wraps the
    whole page. How much a slot holds is taken from all pages of the site.
    """
    regions = [Region("", None, False)]

    def visit(slot: Slot, known: Slot, region: Region, apart: bool) -> None:
        tag, _, names = slot.mark.partition(" ")
        if tag in APART:
            return
        apart |= bool(NAMED_APART.search(names)) and tag not in ("html", "body", "main")
        if tag in ARTICLE or tag == "form" and not apart:
            region = Region(tag, region, apart or tag == "form", max(known.elements / known.pages, 1.0))
            regions.append(region)
            apart = False
        apart |= region.tag not in ARTICLE and (tag == "header" or bool(HEADER.search(names)))
        constant = known.digest is not None and known.pages >= max(PAGES, SHARE * template.pages)
        linked = region.tag not in ARTICLE and 2 * known.link_chars > known.chars
        if not (apart or constant or linked):
            region.slots.append(slot)
            region.chars += known.chars / known.pages
        for i, j in align(slot.below, known.below)[1]:
            if i is not None:
                visit(slot.below[i], slot.below[i] if j is None else known.below[j], region, apart)

    visit(page, template, regions[0], False)
    most = max(regions, key=lambda r: r.chars / r.elements)
    # Long comments or a long form don't displace a short story.
    beside = most.doubtful and (most.elements >= 2 or most.tag == "form")
    found: set[int] = set()
    for region in regions:
        large = beside or 2 * region.chars / region.elements > most.chars / most.elements
        if region is most or large and not region.doubtful:
            found.update(map(id, region.slots))
            while region := region.around:
                if region.tag in ARTICLE:  # a title may stand beside the inner element
                    found.update(map(id, region.slots))
    return found


@lru_cache(maxsize=256)
def _template(packed: str) -> Slot:
    return Slot.unpack(json.loads(packed))


@lru_cache(maxsize=4096)
def _article_numbers(shape: str, packed: str) -> frozenset[int]:
    slots = slots_of(shape)
    found = article_slots(slots[0], _template(packed))
    return frozenset(i for i, slot in enumerate(slots) if id(slot) in found)


def templates(pages: DataFrame) -> DataFrame:
    """The template of each ``site`` (``template``), merged from all its different pages in ``html``.

    Pages that tell the same story count once. Each task merges the pages it gets, so a site has
    a row per task at most when the templates themselves are merged, one by one.
    """
    schema = StructType([StructField("site", StringType()), StructField("template", StringType())])
    filled = StructType([
        StructField("site", StringType()), StructField("story", StringType()),
        StructField("shape", StringType()), StructField("fill", ArrayType(LongType())),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for site, html in zip(batch.column(0), batch.column(1)):
                page = Page(html.as_py() or "")
                yield {"site": site.as_py(), "story": page.story(), "shape": page.shape(), "fill": page.fill()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sites = Templates()
        for batch in batches:
            seen: dict[tuple[str, str], list[Slot]] = {}
            for site, shape, fill in zip(*(column.to_pylist() for column in batch.columns)):
                held = zip(*(fill[i::4] for i in range(4)))
                if (site, shape) in seen:
                    for slot, values in zip(seen[site, shape], held):
                        slot.add(*values)
                else:
                    seen[site, shape] = slots_of(shape)
                    for slot, values in zip(seen[site, shape], held):
                        slot.digest, slot.chars, slot.link_chars, slot.elements = values
            for (site, _), slots in seen.items():
                sites.learn(site, slots[0])
        for site, slot in sites.items():
            yield {"site": site, "template": json.dumps(slot.pack())}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for site, group in groupby(rows, itemgetter("site")):
            whole = Templates()
            for row in group:
                whole.learn(site, Slot.unpack(json.loads(row["template"])))
            yield {"site": site, "template": json.dumps(whole[site].pack())}

    read_pages = pages.select("site", "html").mapInArrow(lambda batches: row_batches(read(batches), filled), filled)
    different = read_pages.groupBy("site", "story").agg(F.min(F.struct("shape", "fill")).alias("page"))
    different = different.select("site", "page.shape", "page.fill")
    learnt = different.mapInArrow(lambda batches: row_batches(learn(batches), schema), schema)
    ordered = learnt.repartition("site").sortWithinPartitions("site", "template")
    return ordered.mapInArrow(lambda batches: row_batches(join(batches), schema), schema)


def extract_text(df: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """Rows of ``df`` with the main text of each page; a null page has an empty one.

    Blocks come in page order with one space between, white space inside a block
    is one space. Pages of one host share a template; pages without a host are
    one site. A column of ``df`` named as ``output`` is replaced. On sites with fewer than
    three different pages, repeated text can't be told from a story and stays, unless
    its element is named as a menu, an advert and the like.
    """
    site = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    learnt = templates(df.select(site.alias("site"), F.col(html).alias("html")))
    # A large site's pages are dealt out in parts, each with a copy of the template.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    learnt = learnt.select(F.col("site").alias("_site"), F.col("template").alias("_template"), parts.alias("_part"))
    part = F.pmod(F.xxhash64(url, html), F.lit(PARTS)).cast("int")
    known = df.withColumns({"_site": site, "_part": part}).join(learnt, ["_site", "_part"]).drop("_site", "_part")
    position, last = known.columns.index(html), len(known.columns) - 1

    def compute(batch: pa.RecordBatch) -> list[list[str]]:
        texts = []
        for source, packed in zip(batch.column(position), batch.column(last)):
            page = Page(source.as_py() or "")
            wanted = _article_numbers(page.shape(), packed.as_py())
            texts.append(" ".join(text for slot, text in page.blocks if slot in wanted))
        return [texts]

    return append_columns(known, [StructField(output, StringType())], compute).drop("_template")
