"""Leaf text blocks of a web page and the features that tell its main text from the rest."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

#: A comment, a declaration, or a tag with its closing slash, name and attributes.  A tag that
#: meets the next one before its end is text, so no part of a broken page is searched again and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.DOTALL
)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template title svg iframe object canvas textarea select".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds if both are in one group.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})
#: Elements inside so many others stand beside each other, as in browsers.
DEEPEST = 512
AREAS = frozenset("article main nav header footer aside form".split())


class Block(NamedTuple):
    """White space in ``text`` is single spaces; ``path`` has (tag, names) of each open element."""

    text: str
    path: tuple[tuple[str, str], ...]
    link_chars: int


def leaf_blocks(page: str) -> list[Block]:
    """Blocks of text between block-level tags, in page order, character references decoded.

    Unclosed and stray tags are tolerated the way browsers do: an opening block
    ends an open paragraph, and a closing tag without a partner is ignored.
    """
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    # The path as blocks share it, until it changes, and how often each tag is open in it.
    shared: tuple[tuple[str, str], ...] | None = ()
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    link_chars, links, at = 0, 0, 0

    def finish() -> None:
        nonlocal link_chars, shared
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            shared = tuple(path) if shared is None else shared
            blocks.append(Block(text, shared, link_chars))
        parts.clear()
        link_chars = 0

    def leave() -> str:
        nonlocal shared
        shared = None
        tag = path.pop()[0]
        open_tags[tag] -= 1
        return tag

    while found := MARKUP.search(page, at):
        parts.append(page[at : found.start()])
        link_chars += (found.start() - at) * (links > 0)
        at = found.end()
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        finish()
        if closing:
            if open_tags[tag]:
                while leave() != tag:
                    pass
            continue
        if tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if path and (path[-1][0] == "p" or any(tag in group and path[-1][0] in group for group in SIBLINGS)):
            leave()
        if tag not in EMPTY and len(path) < DEEPEST:
            names = " ".join(value.strip("\"'") for _, value in ATTRIBUTE.findall(found[3]))
            path.append((tag, names))
            open_tags[tag] += 1
            shared = None
    parts.append(page[at:])
    finish()
    return blocks


@lru_cache(maxsize=50_000)
def _path_features(path: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    found = {f"in {tag}" for tag, _ in path}
    for _, names in path:
        spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()
        found.update(f"named {name}" for name in re.findall(r"[a-z]+", spaced))
    area = next((tag for tag, _ in reversed(path) if tag in AREAS), "none")
    found.add(f"area {area}")
    if path:
        found.add(f"leaf {path[-1][0]}")
    return tuple(sorted(found))


def block_features(block: Block) -> list[str]:
    """Names of the features that hold for a block: its ancestors, their names, and its text."""
    n = len(block.text.split())
    size = next(name for most, name in ((3, "few"), (10, "some"), (40, "many"), (n, "very many")) if n <= most)
    found = [*_path_features(block.path), f"words {size}"]
    if 2 * block.link_chars > len(block.text):
        found.append("mostly links")
    if block.text[-1] in ".!?":
        found.append("ends as a sentence")
    return found
