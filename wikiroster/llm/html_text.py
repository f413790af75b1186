"""Main text of web pages, found by deducing the template that pages of one host share.

The tokens of a page are the texts that its elements hold themselves, each in its place.  Tokens
that occur on exactly the same pages of a host form an equivalence class.  A class on most pages
is the template; smaller classes of many pieces, such as the menu of one section, are nested in it
where it leaves room for them.  What no class holds is the article.  A page that deviates leaves
its tokens to other classes and does no harm.  Names of elements and classes only help where a
menu or an advert changes from page to page.  Vectors are compared by hashes that Spark combines,
so no host's pages are ever gathered.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.llm.common import slices, table, texts, written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>",
    re.I | re.S,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold others and so give a page its structure.
CONTAINERS = frozenset("html head body nav header footer aside article main section div form ul ol dl table title menu dialog button".split())
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big cite code data del dfn em font i img ins kbd label map mark meter nobr output picture progress "
    "q rp rt ruby s samp small source span strike strong sub sup time track tt u var video wbr".split()
)
#: Elements that never hold anything, and those that end where the next one of their kind begins.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ROWS = frozenset("dd dt li option td th tr".split())
#: Elements, and names of classes, ids and roles, that mark what is not part of an article.
ASIDE_TAGS = frozenset("head title nav header footer aside form menu dialog button".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "footer header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside such a word in one name; with any other, as in "entry-header", the name tells nothing.
BESIDE = frozenset(
    "area articles bar block bottom box buttons container global inner left links list main page posts primary right secondary section site "
    "slot stories top unit wrap wrapper".split()
)
#: A host marks its articles if this share of its pages has text inside article or main elements.
SUPPORT = 0.1
#: A class belongs to the template if it is on this many different pages of a host, and either on more than half of
#: them or made of at least PIECES blocks of text outside articles.
LEAST, PIECES = 3, 4
#: Stand for a page, and for a page with a marked article, among the hashes of texts.
PAGE, MARKED = 0, 1


def _names(attributes: str) -> list[str]:
    """Classes, ids and roles in lower case, with their words joined by hyphens."""
    whole = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower()
    return [name for name in ("-".join(re.findall("[a-z]+", name)) for name in whole.split()) if name]


def _tells_aside(name: str) -> bool:
    words = set(name.split("-"))
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | BESIDE


def slots(page: str) -> list[tuple[str, int, str]]:
    """The page's text in order as (place in the structure, number of the element, text), markup removed.

    A place reads like ``html/body/div.ad``.  Blocks are separated by a line end of their own.
    """
    found, stack, at = [], [], 0
    place, element, opened = "", 0, 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            found.append((place, element, page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            found.append((place, element, "\n"))
        if not token[2] and tag not in INLINE:
            while stack and (stack[-1][0] == "p" or tag in ROWS and stack[-1][0] == tag):
                stack.pop()  # ended by what begins here
        names = _names(token[4]) if token[4] and not token[2] else []
        if tag in CONTAINERS or any(tag == open_[0] for open_ in stack) or tag not in VOID and any(map(_tells_aside, names)):
            if token[2]:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            elif not token[4].rstrip().endswith("/"):
                opened += 1
                stack.append((tag, ".".join([tag, *sorted(set(names))]), opened))
        place = "/".join(name for _, name, _ in stack)
        element = stack[-1][2] if stack else 0
    if at < len(page):
        found.append((place, element, page[at:]))
    return found


def remembered(function: Callable[[str], bool]) -> Callable[[str], bool]:
    """``function`` with its results kept in a plain dictionary, which can be sent to workers."""
    known: dict[str, bool] = {}

    def look_up(argument: str) -> bool:
        if argument not in known:
            if len(known) >= 100_000:
                known.clear()
            known[argument] = function(argument)
        return known[argument]

    return look_up


@remembered
def is_aside(place: str) -> bool:
    """Whether a place lies in a menu, footer, advert or the like.  An article's own header does not."""
    inside = False
    for element in place.split("/"):
        tag, *names = element.split(".")
        # The page as a whole is never aside, though its class may tell that it has a sidebar.
        named = tag not in ("html", "body") and any(_tells_aside(name) for name in names if not (inside and name == "header"))
        if tag in ASIDE_TAGS and not (inside and tag == "header") or named:
            return True
        inside |= tag in ("article", "main")
    return False


@remembered
def is_marked(place: str) -> bool:
    """Whether a place lies inside an article or main element."""
    return any(element.split(".")[0] in ("article", "main") for element in place.split("/"))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def own_texts(found: list[tuple[str, int, str]]) -> dict[int, tuple[str, str]]:
    """Place and own text of each element that has any and is not aside, by its number."""
    parts: dict[int, tuple[str, list[str]]] = {}
    for place, element, text in found:
        if not is_aside(place):
            parts.setdefault(element, (place, []))[1].append(text)
    joined = {element: (place, " ".join("".join(texts_).split())) for element, (place, texts_) in parts.items()}
    return {element: (place, text) for element, (place, text) in joined.items() if text}


def slot_hash(place: str, text: str) -> int | None:
    """Identifies a text in its slot; the own text of an article or main element is never template."""
    return None if place.rpartition("/")[2].split(".")[0] in ("article", "main") else _hash(f"{place}\n{text}")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, marked, template): whether a host marks its articles, and the hashes of its template's tokens.

    ``pages`` has (host, html).  Pages with the same longest text count as one, so that
    copies of an article do not make it look like a template.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = set()
            for host, text in zip(batch["host"].to_pylist(), texts(batch["html"]).to_pylist()):
                found = slots(text)
                own = own_texts(found)
                if own:
                    article = _hash(max((text for _, text in own.values()), key=len))
                    blocks = Counter(element for _, element, part in found if part != "\n" and not part.isspace())
                    known = {slot_hash(*own[e]): 0 if is_marked(own[e][0]) else blocks[e] for e in own} | {PAGE: 0}
                    if any(is_marked(place) for place, _ in own.values()):
                        known[MARKED] = 0
                    known.pop(None, None)
                    rows |= {(host, article, slot, n) for slot, n in known.items()}
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema([("host", pa.string()), ("article", pa.int64()), ("slot", pa.int64()), ("blocks", pa.int64())])
    found = pages.mapInArrow(hashed, "host string, article long, slot long, blocks long")
    found = found.groupBy("host", "article", "slot").agg(F.min("blocks").alias("blocks"))
    # Which pages hold a token: equal for tokens of one class, however many pages there are.
    vector = F.bit_xor(F.xxhash64("article")).alias("vector")
    tokens = found.groupBy("host", "slot").agg(F.count("*").alias("n"), vector, F.min("blocks").alias("blocks"))
    special = F.col("slot").isin(PAGE, MARKED)
    tokens = written(tokens.where(special | (F.col("n") >= LEAST)), "slots")
    totals = tokens.where(F.col("slot") == PAGE).select("host", F.col("n").alias("pages"))
    classes = tokens.where(~special).groupBy("host", "vector").agg(F.sum("blocks").alias("pieces"))
    placed = tokens.join(totals, "host").join(classes, ["host", "vector"], "left")
    common = placed.where(special | (2 * F.col("n") > F.col("pages")) | (F.col("pieces") >= PIECES))
    return common.groupBy("host").agg(
        F.coalesce(F.max(F.when(F.col("slot") == MARKED, F.col("n") >= F.col("pages") * SUPPORT)), F.lit(False)).alias("marked"),
        F.collect_list(F.when(~special, F.col("slot"))).alias("template"),
    )


def main_text(page: str, marked: bool, template: set[int]) -> str:
    """The text that is neither aside nor template; white space is collapsed and blocks are joined by a space.

    If the host marks its articles, text around them is left out on pages that have one.
    """
    found = slots(page)
    own = own_texts(found)
    inside = {element for element, (place, _) in own.items() if is_marked(place)} if marked else set()
    kept = {element for element in inside or own if slot_hash(*own[element]) not in template}
    return " ".join(html.unescape("".join(text for _, element, text in found if element in kept)).split())


def extract_pages(pages: DataFrame, broadcast_hosts: int = 20_000) -> DataFrame:
    """(page_id, url, text) of each row of ``pages`` (page_id, url, html).

    Null or empty html gives an empty text.  Pages without a url count as one host.
    Templates are broadcast up to ``broadcast_hosts`` hosts and joined by host beyond.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", "html", host.alias("host"))
    templates = written(host_templates(known.select("host", "html")), "templates")
    if templates.count() <= broadcast_hosts:
        templates = F.broadcast(templates)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = zip(texts(batch["html"]).to_pylist(), batch["marked"].to_pylist(), batch["template"].to_pylist())
            found = [main_text(page, bool(marked), set(template or ())) for page, marked, template in rows]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], names=["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    joined = known.join(templates, "host", "left").select("page_id", "url", "html", "marked", "template")
    return joined.mapInArrow(extracted, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page with its length in characters."""
    found = extract_pages(table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
