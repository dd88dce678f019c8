"""Parse a web page into text blocks, each associated with its root-to-leaf tag path."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from emberwatch.llm.furniture import furniture_words, is_boilerplate_label

# Matches a comment, an element whose content is not page text, a tag, or a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|(.*?)(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NUMBER = re.compile(r"[0-9]+")

# Inline elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr"
    " picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var"
    " wbr".split()
)
# Elements without content, and elements whose content is not rendered as body text.
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Layout elements. Without a class, they can only be distinguished by position.
_LAYOUT_TAGS = frozenset({"article", "div", "table", "td", "tr"})
# Elements that contain other blocks, and elements that can hold a container's label.
_CONTAINER_TAGS = frozenset({"div", "section"})
_LABEL_TAGS = _CONTAINER_TAGS | {"h2", "h3", "h4", "h5", "h6", "p"}
_LINK_DENSITY_THRESHOLD = 0.8


@dataclass(eq=False)
class TagPath:
    """A tag path from the page root, with aggregate statistics for its direct content.

    ``first`` and ``last`` are the indices of its first and last blocks in the page's block list.
    """

    tag: str
    names: str = ""
    parent: "TagPath | None" = None
    elements: int = 0
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    inputs: int = 0
    first: int = 0
    last: int = 0
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


@dataclass(slots=True)
class _Element:
    """An open element on the parser stack. ``path`` is None if its content is skipped."""

    tag: str
    path: TagPath | None
    blocks_before: int


class Page:
    """A parsed page: ``title``, ``paths`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, markup: str, punctuation: str) -> None:
        self.title = ""
        self.paths = [TagPath("body", elements=1)]
        self.blocks: list[tuple[TagPath, str]] = []
        self._punctuation = punctuation
        self._open = [_Element("", self.paths[0], 0)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_length = 0
        # Stack depth at the start of the current link; 0 outside links.
        self._link_depth = 0
        self._after_break = False

        position = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            raw_tag, raw_content, closing, tag, attributes = match.groups("")
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(
                    _decode_entities(raw_content.partition(">")[2]).split()
                )
        self._add_text(markup[position:])
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self._break_line()
            return
        attributes = {
            key.lower(): val.strip("\"'") for key, val in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag not in _INLINE_TAGS:
            self._end_block()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self._pop()
        parent = self._open[-1].path
        if tag == "input" and parent and attributes.get("type") != "hidden":
            parent.inputs += 1
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and raw_attrs.endswith("/")):
            return
        if tag in _SKIPPED_TAGS or _is_hidden(attributes) or parent is None:
            self._push(tag, None)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else 0
        elif tag not in _INLINE_TAGS:
            names = _extract_element_names(tag, attributes)
            position = len(self.paths) if tag in _LAYOUT_TAGS and not names else None
            self._push(tag, self._step(parent, tag, names, position))
        elif (
            furniture_words(_extract_element_names(tag, attributes))
            and self._is_between_blocks()
        ):
            self._push(tag, None)

    def _end(self, tag: str) -> None:
        is_open = self._open_tags[tag] > 0
        if is_open and tag not in _INLINE_TAGS:
            self._end_block()
        if tag == "a":
            self._link_depth = 0
        while is_open and self._pop() != tag:
            pass

    def _is_between_blocks(self) -> bool:
        return not self._texts and self._open[-1].tag in _CONTAINER_TAGS | {
            "article",
            "main",
        }

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self._texts.append(" ")
        self._after_break = True

    def _add_text(self, raw_text: str) -> None:
        is_indentation = not self._texts and raw_text.isspace()
        if raw_text and not is_indentation and self._open[-1].path:
            text = _decode_entities(raw_text)
            self._texts.append(text)
            self._after_break &= text.isspace()
            if self._link_depth:
                self._link_length += len(" ".join(text.split())) + 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            if is_boilerplate_label(text):
                self._set_labelled_aside()
            path = next(
                element.path for element in reversed(self._open) if element.path
            )
            if self._link_length >= _LINK_DENSITY_THRESHOLD * len(text):
                path = self._step(path, "a", "", None)
            path.last = len(self.blocks)
            path.first = path.first if path.blocks else path.last
            path.blocks += 1
            path.length += len(text)
            path.link_length += min(self._link_length, len(text))
            path.punctuation += sum(map(text.count, self._punctuation))
            self.blocks.append((path, text))
        self._texts, self._link_length, self._after_break = [], 0, False

    def _set_labelled_aside(self) -> None:
        """Mark the current label as an aside, along with the container it starts, if any."""
        label = self._open[-1]
        if (
            not label.path
            or label.tag not in _LABEL_TAGS
            or label.blocks_before < len(self.blocks)
        ):
            return
        outer = self._open[-2]
        starts_container = outer.tag in _CONTAINER_TAGS and outer.blocks_before == len(
            self.blocks
        )
        asides = (
            [outer, label]
            if starts_container and label.tag not in _CONTAINER_TAGS
            else [label]
        )
        parent = asides[0].path.parent
        for element in asides:
            element.path.elements -= 1
            element.path = parent = self._step(parent, element.tag, "aside", None)

    def _step(
        self, parent: TagPath, tag: str, names: str, position: int | None
    ) -> TagPath:
        if (path := parent.children.get((tag, names, position))) is None:
            path = parent.children[tag, names, position] = TagPath(tag, names, parent)
            self.paths.append(path)
        path.elements += 1
        return path

    def _push(self, tag: str, path: TagPath | None) -> None:
        self._open.append(_Element(tag, path, len(self.blocks)))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _extract_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Return the classes, id and role, stripping digits from sequential ids such as "p1", "p2"."""
    if not attributes:
        return ""
    classes, element_id, role = (
        attributes.get(key, "") for key in ("class", "id", "role")
    )
    if classes or tag not in _LAYOUT_TAGS:
        element_id = _NUMBER.sub("", element_id)
    return f"{classes} {element_id} {role}".strip()


def _decode_entities(raw_text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )
