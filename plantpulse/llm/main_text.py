"""Main text of web pages, found with templates deduced from pages of the same host."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.url_filter import url_host
from plantpulse.session import stage_table

# A template class must hold on this many pages of its host, and on this share of them.
MIN_PAGES = 2
MIN_SHARE = 0.1
# Slots count as main text from this share of the text that the largest slot has on a page.
MAIN_SHARE = 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|iframe|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.DOTALL | re.IGNORECASE)
_NAME = re.compile(r"""\b(id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements without content or end tag, those that only style a part of a block, and those
# that hold a part of the page.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("html body article main section div nav header footer aside form table td ul ol dl".split())
# Containers that never hold main text, by element or by a name in their id, class or role.
_OUTSIDE = frozenset("head nav header footer aside form button select dialog menu title".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_END_OF_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                      "nav ol p pre section table ul".split())


@lru_cache(maxsize=10000)
def _token(above: str, name: str) -> str:
    """Short name of a container by its tag and attributes and by the containers around it."""
    return blake2b(f"{above} {name}".encode("utf-8", "replace"), digest_size=9).hexdigest()


class _Element:
    """An open element. ``holder`` is the nearest container, itself included, and ``above`` the next one.

    Its text is ``outside`` the main text if it or an outer container is page furniture. It is
    ``doubtful`` if a container's name only has a part that sounds so, as in ``cookie-notice``
    but also in ``social-history``; that counts against it outside the main slots alone.
    """

    __slots__ = ("tag", "token", "outside", "doubtful", "linked", "holder", "above")

    def __init__(self, tag: str, attributes: str, parent: "_Element | None"):
        named = [next(filter(None, m.groups()[1:]), "") for m in _NAME.finditer(attributes)] if attributes else []
        self.tag = tag
        self.above = parent.holder if parent else None
        self.holder = self if tag in _CONTAINERS else self.above
        self.token = _token(self.above.token if self.above else "", " ".join([tag, *sorted(named)])) \
            if self.holder is self else ""
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.outside = bool(parent and parent.outside) or tag in _OUTSIDE
        self.doubtful = bool(parent and parent.doubtful)
        if named and tag in _CONTAINERS and tag not in ("html", "body", "article", "main"):
            text = " ".join(named).lower()
            self.outside |= not _OUTSIDE_NAMES.isdisjoint(text.split())
            self.doubtful |= not _OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", text))


def _walk(page: str) -> Iterator[tuple[str, list[_Element], str]]:
    """Steps through a page: ``("open", stack, "")``, ``("text", stack, raw)`` or ``("break", stack, "")``."""
    stack: list[_Element] = []
    at = 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            yield "text", stack, page[at:match.start()]
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            yield "break", stack, ""
        elif tag == "br":
            yield "text", stack, " "
        if match[2]:
            # An end tag closes the nearest element of its name, if it is open.
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None and (tag not in _INLINE or all(e.tag in _INLINE for e in stack[depth:])):
                del stack[depth:]
            continue
        if tag in _END_OF_P:
            open_p = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == "p"
                           or stack[i].tag in _CONTAINERS), None)
            if open_p is not None and stack[open_p].tag == "p":
                del stack[open_p:]
        if tag not in _VOID:
            stack.append(_Element(tag, match[4], stack[-1] if stack else None))
            yield "open", stack, ""
    if at < len(page):
        yield "text", stack, page[at:]


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and container token: its occurrence vector as a checksum, and the text it holds.

    A token that occurs n times on a page adds n times the page's random number, so
    tokens with equal vectors have equal sums, and sums of parts of a host add up.
    The lowest and highest checksum of its text tell whether all pages have the same.
    """
    for frame in batches:
        totals: dict[tuple[str, str], list] = {}
        for host, number, page in zip(frame["host"], frame["number"], frame["html"]):
            seen: dict[str, list] = {}
            for kind, stack, text in _walk(page or ""):
                if kind == "open" and stack[-1].holder is stack[-1]:
                    above = stack[-1].above
                    seen.setdefault(stack[-1].token, [above.token if above else "", stack[-1].tag, 0, 0, 0])[2] += 1
                elif kind == "text" and stack and not (stack[-1].outside or stack[-1].doubtful or stack[-1].linked) \
                        and (text := text.strip()):
                    raw, holder = text.encode("utf-8", "replace"), stack[-1].holder
                    while holder is not None:
                        entry = seen[holder.token]
                        entry[3] += len(text)
                        entry[4] = zlib.crc32(raw, entry[4])
                        holder = holder.above
            for token, (above, tag, times, chars, text_sum) in seen.items():
                old = totals.get((host, token), [above, tag, 0, 0, 0, 0, text_sum, text_sum, number, number])
                totals[host, token] = [above, tag, old[2] + 1, old[3] + times, old[4] + times * number, old[5] + chars,
                                       min(old[6], text_sum), max(old[7], text_sum), min(old[8], number), max(old[9], number)]
        yield pd.DataFrame([[*key, *entry] for key, entry in totals.items()],
                           columns=["host", "token", "above", "tag", "pages", "times", "vector", "chars",
                                    "low_text", "high_text", "low_page", "high_page"])


def _choose_slots(template: pd.DataFrame) -> pd.DataFrame:
    """The main slots of one host's template."""
    tokens = {row.token: row for row in template.itertuples()}
    own = {token: row.chars for token, row in tokens.items()}
    for row in tokens.values():
        if row.above in own:
            own[row.above] -= row.chars
    per_page = {token: own[token] / row.pages for token, row in tokens.items() if own[token] > 0}
    if not per_page:
        return pd.DataFrame({"host": [], "main": []})
    # Text that is the same on all pages is furniture if other slots of comparable size differ;
    # a short line that differs doesn't make it so.
    differing = {token: chars for token, chars in per_page.items() if tokens[token].low_text != tokens[token].high_text}
    if differing and max(differing.values()) >= MAIN_SHARE * max(per_page.values()):
        per_page = differing
    largest = per_page[max(per_page, key=lambda token: (own[token], token))]
    # A class of tokens that occur together is one layout or one repeated record; it has main
    # text if its largest slot does, and then so have its other slots of comparable size.
    classes: dict[tuple[int, int, int], list[str]] = {}
    for token in per_page:
        row = tokens[token]
        classes.setdefault((row.vector, row.times, row.pages), []).append(token)
    main = set()
    for members in classes.values():
        most = max(per_page[token] for token in members)
        if most >= MAIN_SHARE * largest:
            main |= {token for token in members if per_page[token] >= MAIN_SHARE * most}
    # Titles and other short parts belong to the article around a main slot.
    for token in list(main):
        while token in tokens and tokens[token].tag not in ("article", "main"):
            token = tokens[token].above
        if token in tokens:
            main.add(token)
    return pd.DataFrame({"host": [template["host"].iloc[0]], "main": [sorted(main)]})


def host_templates(pages: DataFrame) -> DataFrame:
    """Deduce per host which containers hold the main text.

    ``pages`` has ``host, number, html``, with a random ``number`` per page. A token
    is a container at its place among others. Tokens of one host with equal occurrence
    vectors form a class; the classes on enough pages are the template. They nest as the
    pages do, so a token's slot is the text it holds outside the template's inner tokens.
    Main slots have the most text outside links and page furniture, preferably text that
    differs between pages. Returns ``host, main``, the tokens of main slots. Hosts with a single
    page have no template.
    """
    counted = (pages.mapInPandas(_count_tokens, "host string, token string, above string, tag string, pages long, "
                                 "times long, vector long, chars long, low_text long, high_text long, low_page long, "
                                 "high_page long")
               .groupBy("host", "token").agg(
                   *[F.min(c).alias(c) for c in ("above", "tag", "low_text", "low_page")],
                   *[F.max(c).alias(c) for c in ("high_text", "high_page")],
                   *[F.sum(c).alias(c) for c in ("pages", "times", "vector", "chars")])
               .where(f"pages >= {MIN_PAGES} AND low_page < high_page"))
    counted = stage_table(counted, "tokens")
    most = counted.groupBy("host").agg(F.max("pages").alias("most"))
    # A token's outer ones are on at least as many pages, so the template has no gaps. The
    # share bounds its size by the containers of a few pages.
    template = counted.join(most, "host").where(f"pages >= {MIN_SHARE} * most").drop("most")
    return template.groupBy("host").applyInPandas(_choose_slots, "host string, main array<string>")


def extract_text(page: str | None, main: Collection[str] = ()) -> str:
    """Main text of a page, one line per block.

    All text inside the main slots of the host's template counts, whether other pages
    repeat it or not. A page without text there has it inside an article or main element,
    or else anywhere. Menus, headers, footers, sidebars, notices, adverts, forms and
    comments never count.
    """
    def in_slot(holder: _Element | None) -> bool:
        while holder is not None and holder.token not in main:
            holder = holder.above
        return holder is not None

    # Per block where it stands, best place first, and its text.
    blocks: list[tuple[tuple[bool, ...], list[str]]] = [((), [])]
    for kind, stack, text in _walk(page or ""):
        if kind == "break":
            if blocks[-1][1]:
                blocks.append(((), []))
        elif kind == "text" and not (stack and stack[-1].outside):
            if not blocks[-1][1]:
                places = (bool(stack) and in_slot(stack[-1].holder), any(e.tag in ("article", "main") for e in stack),
                          not (stack and stack[-1].doubtful), True)
                blocks[-1] = (places, blocks[-1][1])
            blocks[-1][1].append(text)
    lines = [(places, " ".join(html.unescape("".join(parts)).split())) for places, parts in blocks]
    lines = [line for line in lines if line[1]]
    best = min((places.index(True) for places, _ in lines), default=0)
    return "\n".join(text for places, text in lines if places[best])


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``page_id, url, html``: ``page_id, url, text, n_chars``.

    Templates come from all pages of a host, summed before they are shuffled, so a
    host of any size needs little; pages that repeat others change nothing. Pages
    with a null url share the empty host. A null or empty html gives an empty text.
    """
    named = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    numbered = named.select("host", (F.pmod(F.xxhash64("html"), F.lit((1 << 31) - 1)) + 1).alias("number"), "html")
    slots = stage_table(host_templates(numbered), "templates")

    @F.pandas_udf("string")
    def extract(page: pd.Series, main: pd.Series) -> pd.Series:
        return pd.Series([extract_text(p, () if m is None else set(m)) for p, m in zip(page, main)], dtype=object)

    return (named.join(slots, "host", "left").select("page_id", "url", extract("html", "main").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
