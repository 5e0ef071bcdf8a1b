"""Main text of web pages from wrappers inferred for each host.

A wrapper is a regular expression without unions over the tags and texts of a
page.  All pages of a host that share their outer sections are aligned: a unit
that follows itself becomes a repeated group, what only some pages hold becomes
an optional group, and texts that differ become slots.  The slots show which
region of these pages carries their own text; that region is then read from every
page, without the parts that are menus, notices, adverts and the like, and without
what most pages hold in the same place before or after their own text.

Tasks align the pages they hold and their wrappers are merged in rounds, so no
task needs all pages of a host.
"""

from __future__ import annotations

import html
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import cut, join_model
from cairn.tables import read_table

# Partial wrappers that one task merges in a round.
MERGED = 16
# Wrappers and counts of texts that a task holds before it hands them on.
HELD_WRAPPERS, HELD_TEXTS = 1_000, 1 << 19
# Sections down to this depth tell which pages share a structure.
OUTER_DEPTH = 4
# Fewer pages do not show what belongs to their template.
LEAST_PAGES = 3
LONGEST_UNIT = 12
BROADCAST_BYTES = 32 << 20

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SECTIONS = {"html", "body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "head", "dialog",
            "button", "select", "table", "ul", "ol", "dl", "figure", "details", "blockquote"}
BLOCKS = SECTIONS - {"button", "select"} | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "td", "th", "dt", "dd", "pre",
                                              "hr", "figcaption", "address", "caption", "summary", "center"}
BESIDE_TAGS = {"head", "nav", "footer", "aside", "form", "dialog", "button", "select"}
# Words in class, id or role that mark what stands beside the text.
BESIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner promo promoted sponsor sponsored sidebar widget nav
    navbar navigation menu breadcrumb breadcrumbs pagination pager footer masthead cookie cookies consent gdpr notice alert popup
    modal overlay newsletter subscribe subscription signup login search share sharing social related recommended comment comments
    disqus reply replies respond discussion copyright legal disclaimer complementary contentinfo tags toolbar skip""".split())
CONTENT_TAGS = {"article", "main"}
PAGE_TAGS = {"html", "body"}
OUTER_TAGS = {"html", "body", "article", "main", "section", "div", "nav", "header", "footer", "aside"}


def _key(tag: str, attributes: str) -> str:
    """A section's tag with the words of its class, id and role, such as ``div.post.body``.

    On the page and the article themselves, names such as ``has-sidebar`` and
    ``comments-open`` tell what else there is, so only whole names count for an
    article and none for a page.
    """
    names = [] if tag in PAGE_TAGS or not attributes else [value.strip("\"'") for _, value in ATTRIBUTE.findall(attributes)]
    if tag in CONTENT_TAGS:
        names = [name for value in names for name in value.split() if name.isalpha()]
    return ".".join([tag, *(w for name in names for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w)])


def _beside(key: str, inside: bool, named: bool = True) -> bool:
    """Whether a section stands beside the text, by its tag or, if ``named``, its words.

    A header does unless it is ``inside`` the article.
    """
    tag, *words = key.split(".")
    if not named:
        return tag in BESIDE_TAGS or tag == "header" and not inside
    return tag in BESIDE_TAGS or not BESIDE_WORDS.isdisjoint(words) or (not inside and (tag == "header" or "header" in words))


def _is_content(key: str) -> bool:
    tag, *words = key.split(".")
    return tag in CONTENT_TAGS or "main" in words or words[-2:] == ["article", "body"]


def read_tokens(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Kind (``open``, ``close``, ``text``), value and enclosing sections of every tag and text of a page.

    Closing tags that nothing opened are ignored, and a section that closes ends
    the open ones inside it.  Scripts, styles, titles and comments are left out.
    """
    path: tuple[str, ...] = ()
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield "text", page[at:found.start()], path
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in SECTIONS:
            yield "close" if found[2] else "open", tag, path
        elif not found[2]:
            path += (_key(tag, found[4]),)
            yield "open", path[-1], path
        else:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(".")[0] == tag), None)
            if depth is not None:
                yield "close", path[depth], path
                path = path[:depth]
    if at < len(page):
        yield "text", page[at:], path


# A wrapper is a list of items: ("tag", name), ("text", text, path), ("slot", path), ("plus", items) or ("maybe", items).
Item = tuple


def _shape(item: Item) -> tuple:
    if item[0] in ("text", "slot"):
        return ("text", item[-1])
    return ("tag", item[1]) if item[0] == "tag" else ("group", tuple(map(_shape, item[1])))


def _join(a: Item, b: Item) -> Item:
    """Two items of one shape as one: differing texts become a slot."""
    if a[0] in ("text", "slot"):
        return a if a == b else ("slot", a[-1])
    return a if a[0] == "tag" else ("plus" if "plus" in (a[0], b[0]) else a[0], [_join(x, y) for x, y in zip(a[1], b[1])])


def fold_repeats(items: list[Item]) -> list[Item]:
    """Replace units that follow themselves by one repeated group."""
    out: list[Item] = []
    shapes: list[tuple] = []
    for item in items:
        out.append(item)
        shapes.append(_shape(item))
        for n in range(1, min(LONGEST_UNIT, len(out) - 1) + 1):
            if len(out) <= n or (out[-n - 1][0] != "plus" and shapes[-n - 1] != shapes[-1]):
                continue
            unit = shapes[-n:]
            if not any(s[0] == "tag" for s in unit):
                continue
            if len(out) > n and out[-n - 1][0] == "plus" and shapes[-n - 1] == ("group", tuple(unit)):
                out[-n - 1:] = [("plus", [_join(x, y) for x, y in zip(out[-n - 1][1], out[-n:])])]
            elif len(out) >= 2 * n and shapes[-2 * n:-n] == unit:
                out[-2 * n:] = [("plus", [_join(x, y) for x, y in zip(out[-2 * n:-n], out[-n:])])]
            else:
                continue
            shapes[len(out) - 1:] = [_shape(out[-1])]
            break
    return out


def _fold_known(items: list[Item], units: list[tuple]) -> list[Item]:
    """Replace what repeats elsewhere but stands only once here by its repeated group."""
    out, i, shapes = [], 0, list(map(_shape, items))
    while i < len(items):
        n = next((len(u) for u in units if tuple(shapes[i:i + len(u)]) == u), 0)
        out.append(("plus", items[i:i + n]) if n else items[i])
        i += n or 1
    return out


def align(wrapper: list[Item], stream: list[Item]) -> list[Item]:
    """Generalise a wrapper so that it also covers a page or another wrapper; what only one of them holds becomes optional."""
    units = list({_shape(item)[1]: None for item in [*wrapper, *stream] if item[0] == "plus"})
    wrapper, stream = _fold_known(wrapper, units), _fold_known(stream, units)

    def plain(items: list[Item]) -> tuple[list[Item], list[bool]]:
        flat = [(x, item[0] == "maybe") for item in items for x in (item[1] if item[0] == "maybe" else [item])]
        return [x for x, _ in flat], [optional for _, optional in flat]

    (old, old_optional), (new, new_optional) = plain(wrapper), plain(stream)
    out: list[Item] = []

    def maybe(items: list[Item]) -> None:
        if items and out and out[-1][0] == "maybe":
            out[-1] = ("maybe", out[-1][1] + items)
        elif items:
            out.append(("maybe", items))

    shapes = list(map(_shape, old)), list(map(_shape, new))
    same = [(0, 0, len(old))] if shapes[0] == shapes[1] else SequenceMatcher(None, *shapes, autojunk=False).get_matching_blocks()
    i = j = 0
    for a, b, size in same:
        maybe(old[i:a])
        maybe(new[j:b])
        for k in range(size):
            joined = _join(old[a + k], new[b + k])
            if old_optional[a + k] or new_optional[b + k]:
                maybe([joined])
            else:
                out.append(joined)
        i, j = a + size, b + size
    return out


def read_items(tokens: list[tuple[str, str, tuple[str, ...]]]) -> list[Item]:
    """The wrapper of a single page."""
    items: list[Item] = []
    for kind, value, path in tokens:
        if kind == "text":
            text = " ".join(html.unescape(value).split())
            if text:
                items.append(("text", text, path))
        else:
            items.append(("tag", value if kind == "open" else "/" + value))
    return fold_repeats(items)


def infer_wrapper(pages: list[str]) -> list[Item]:
    """The wrapper of pages of one host, aligned in the given order."""
    wrapper: list[Item] | None = None
    for page in pages:
        items = read_items(list(read_tokens(page)))
        wrapper = items if wrapper is None else align(wrapper, items)
    return wrapper or []


def write_expression(wrapper: list[Item]) -> str:
    """A wrapper as text: ``#`` for a slot, ``( )+`` for repeated and ``( )?`` for optional groups."""
    parts = {"tag": lambda x: f"<{x[1]}>", "text": lambda x: re.escape(x[1]), "slot": lambda x: "#",
             "plus": lambda x: f"({write_expression(x[1])})+", "maybe": lambda x: f"({write_expression(x[1])})?"}
    return "".join(parts[item[0]](item) for item in wrapper)


def text_region(wrapper: list[Item]) -> list[str]:
    """The smallest section around all texts that differ or are optional and do not stand beside the text."""
    own: list[tuple[str, ...]] = []

    def visit(items: list[Item], optional: bool) -> None:
        for item in items:
            if item[0] in ("plus", "maybe"):
                visit(item[1], optional or item[0] == "maybe")
            elif item[0] == "slot" or item[0] == "text" and optional:
                if not _stands_beside(item[-1]):
                    own.append(item[-1])

    visit(wrapper, False)
    region = list(own[0]) if own else []
    for path in own:
        region = region[:next((i for i, (a, b) in enumerate(zip(region, path)) if a != b), min(len(region), len(path)))]
    return region


def _stands_beside(path: tuple[str, ...], named: bool = True) -> bool:
    inside = False
    for key in path:
        if _beside(key, inside, named):
            return True
        inside = inside or _is_content(key)
    return False


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def structure_of(tokens: list[tuple[str, str, tuple[str, ...]]]) -> int:
    """A hash of the outer sections of a page, which pages of one template share."""
    outer = {path for kind, _, path in tokens if kind == "open" and len(path) <= OUTER_DEPTH}
    return _hash(*sorted(" ".join(path) for path in outer if all(key.split(".")[0] in OUTER_TAGS for key in path)))


def read_blocks(tokens: list[tuple[str, str, tuple[str, ...]]], named: bool = True) -> list[tuple[tuple[str, ...], str]]:
    """Enclosing sections and text of each block that does not stand beside the text.

    White space inside a block becomes one space, and character references are
    decoded.  If the sections' words leave nothing of a page, its tags alone decide.
    """
    blocks: list[tuple[tuple[str, ...], str]] = []
    pieces: list[str] = []
    current: tuple[str, ...] = ()
    beside: dict[tuple[str, ...], bool] = {}

    def flush() -> None:
        block = " ".join(html.unescape("".join(pieces)).split())
        if block:
            blocks.append((current, block))
        pieces.clear()

    for kind, value, path in tokens:
        if kind == "text":
            if path not in beside:
                beside[path] = _stands_beside(path, named)
            # A button inside a paragraph leaves the paragraph's own text as it is.
            if not beside[path]:
                current = path
                pieces.append(value)
        elif value == "br":
            pieces.append(" ")
        elif value.split(".")[0] in BLOCKS:
            flush()
    flush()
    return blocks if blocks or not named else read_blocks(tokens, named=False)


def place_of(path: tuple[str, ...], block: str) -> int:
    """A hash of a text and the sections around it."""
    return _hash(*path, block)


def main_text(page: str | list[tuple[str, str, tuple[str, ...]]], region: list[str], fixed: set[int]) -> str:
    """The text of a page's article, one line per block.

    Blocks in the region are read, and only marked articles where a page has them; a
    page without the region is read whole.  Blocks whose place is in ``fixed`` recur
    on most pages.  Between the page's own blocks they are headings and phrases that
    articles share; before and after them they belong to the template, unless the
    page holds nothing else.
    """
    own = read_blocks(list(read_tokens(page)) if isinstance(page, str) else page)
    for chosen in (lambda path: list(path[:len(region)]) == region, lambda path: any(map(_is_content, path))):
        own = [b for b in own if chosen(b[0])] or own
    new = [i for i, b in enumerate(own) if place_of(*b) not in fixed] if fixed else []
    return "\n".join(block for _, block in (own[new[0]:new[-1] + 1] if new else own))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``structure``, ``expression``, ``region`` and ``fixed`` from all pages of each host."""
    own = pages.where("html is not null").select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("print"), "html")
    # Exact copies count as one page together.
    copies = cut(own.groupBy("host", "print").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    weighed = join_model(own, copies, ["host", "print"], "left").select("host", "html", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, int], list[Item]] = {}
        held: defaultdict[tuple[str, int, int | None], float] = defaultdict(float)
        part = TaskContext.get().partitionId()

        def handed_on() -> pd.DataFrame:
            rows = [(host, structure, None, None, part, pickle.dumps(wrapper)) for (host, structure), wrapper in found.items()]
            rows += [(*key, n, None, None) for key, n in held.items()]
            found.clear()
            held.clear()
            # Whole numbers beside nulls would otherwise become floats and lose digits.
            return pd.DataFrame(rows, columns=["host", "structure", "place", "n", "part", "wrapper"], dtype=object)

        for batch in batches:
            for host, page, weight in batch.itertuples(index=False):
                tokens = list(read_tokens(page))
                key = host, structure_of(tokens)
                items = read_items(tokens)
                found[key] = align(found[key], items) if key in found else items
                # The entry without a place counts the pages themselves.
                for place in {None, *(place_of(*b) for b in read_blocks(tokens))}:
                    held[(*key, place)] += weight
                if len(found) >= HELD_WRAPPERS or len(held) >= HELD_TEXTS:
                    yield handed_on()
        yield handed_on()

    parts = cut(weighed.mapInPandas(read, "host string, structure long, place long, n double, part long, wrapper binary"))
    counts = parts.where("wrapper is null").groupBy("host", "structure", "place").agg(F.sum("n").alias("n")).where(
        f"place is null or n > {LEAST_PAGES / 2} - 1e-6")
    # Sums of shares are compared with a margin for rounding.
    counts = cut(counts)
    sizes = counts.where("place is null").select("host", "structure", F.col("n").alias("pages"))
    fixed = join_model(counts.where("place is not null"), sizes, ["host", "structure"]).where(
        f"pages > {LEAST_PAGES} - 1e-6 and n > pages / 2 + 1e-6").groupBy("host", "structure").agg(F.sort_array(F.collect_list("place")).alias("fixed"))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["part", "wrapper"])
        first, *others = map(pickle.loads, group["wrapper"])
        for other in others:
            first = align(first, other)
        return group.head(1).assign(part=group["part"].iat[0] // MERGED, wrapper=pickle.dumps(first))

    wrappers = parts.where("wrapper is not null").select("host", "structure", "part", "wrapper")
    most = wrappers.agg(F.max("part")).first()[0] or 0
    while True:
        wrappers = cut(wrappers.groupBy("host", "structure", F.floor(F.col("part") / MERGED)).applyInPandas(
            merge, wrappers.schema))
        if most < MERGED:
            break
        most //= MERGED

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pickle.loads(w) for w in batch["wrapper"]]
            yield batch[["host", "structure"]].assign(expression=list(map(write_expression, found)), region=list(map(text_region, found)))

    described = wrappers.mapInPandas(describe, "host string, structure long, expression string, region array<string>")
    return described.join(fixed, ["host", "structure"], "left")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page; a null page has an empty one."""

    @F.pandas_udf("long")
    def structure(page: pd.Series) -> pd.Series:
        return pd.Series([structure_of(list(read_tokens(p))) if p else 0 for p in page], dtype="int64")

    @F.pandas_udf("string")
    def extract(page: pd.Series, region: pd.Series, fixed: pd.Series) -> pd.Series:
        listed = lambda x: [] if x is None else list(x)
        return pd.Series([main_text(p, listed(r), set(listed(f))) if p else "" for p, r, f in zip(page, region, fixed)], dtype=object)

    needed = wrappers.select(F.col("host").alias("_host"), F.col("structure").alias("_structure"), "region", "fixed").where(
        "size(region) > 0 or size(fixed) > 0")
    size = needed.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    side = F.broadcast(needed) if size <= BROADCAST_BYTES else needed
    joined = pages.join(side, (host_of(F.col("url")) == F.col("_host")) & (structure("html") == F.col("_structure")), "left")
    return joined.withColumn("text", extract("html", "region", "fixed")).drop("_host", "_structure", "region", "fixed")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_text(pages, cut(infer_wrappers(pages)))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
