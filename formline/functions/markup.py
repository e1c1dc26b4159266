"""Lenient HTML element extraction, the only per-row step that Spark's built-in functions cannot express.

Start tags never implicitly close an element. An end tag closes the nearest open element with that name and
all its descendants; unmatched end tags are ignored. Elements still open are closed at the end of the page.
The contents of comments, scripts and styles are skipped.
"""

import re
import sys
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from formline.session import limit_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSES_NOTHING = "/"
_FIRST_TAGS = 512
_CHUNK_CHARACTERS = 1 << 20
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: (?i: (script|style) (?=[\s/>]) {_INSIDE_TAG} > .*? (?: </\1\s*> | \Z ) )  # hidden element
            | (/?[a-zA-Z][^\s/>]*+) (?: > | ({_INSIDE_TAG}) (?: > | \Z ) )              # tag, attributes
            | !-- .*? (?: --> | \Z )                                                    # comment
            | [!?/] [^>]*+ (?: > | \Z ) )                                               # declaration
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Selector(NamedTuple):
    """Matches elements by tag name and, if ``css_class`` is set, by exact class attribute."""

    tag: str
    css_class: str | None = None


class Each(NamedTuple):
    """What to extract per matched element: an ``attribute``, a ``count`` of nested tags, or by default its text."""

    selector: Selector
    attribute: str | None = None
    count: str | None = None


class _PageParser:
    """Lazily parses a page into a sequence of tags. Elements are identified by the index of their start tag."""

    def __init__(self, html: str):
        self.tags = []
        self.attributes = []
        self.texts = []
        # Maps each closed element to the index of the tag that closes it.
        self.ends: dict[int, int] = {}
        self._unread = html
        self._open = []
        self._open_by_name = defaultdict(int)

    def read_on(self) -> bool:
        """Parse the next chunk, roughly doubling the tag count. Return False if the input is already exhausted."""
        if self._unread is None:
            return False
        offset = len(self.tags)
        # split() returns four items per match: the preceding text and the three capture groups.
        parts = _MARKUP.split(self._unread, maxsplit=_FIRST_TAGS + offset)
        self._unread = parts.pop() if len(parts) > 4 * (_FIRST_TAGS + offset) else None
        self.tags += [tag.lower() if tag else _CLOSES_NOTHING for tag in parts[2::4]]
        self.attributes += parts[3::4]
        self.texts += parts[::4]
        self._match_tags(offset)
        return True

    def _match_tags(self, offset: int) -> None:
        tags = self.tags
        ends = self.ends
        open_stack = self._open
        open_by_name = self._open_by_name
        for index, tag in enumerate(tags[offset:], offset):
            if tag in _VOID_TAGS:
                ends[index] = index
            elif tag[0] != "/":
                open_stack.append(index)
                open_by_name[tag] += 1
            elif open_by_name[name := tag[1:]]:
                closed_tag = None
                while closed_tag != name:
                    closed_tag = tags[start := open_stack.pop()]
                    ends[start] = index
                    open_by_name[closed_tag] -= 1

    def first(self, selector: Selector) -> int | None:
        """Return the index of the first matching element, parsing the page until that element is closed."""
        matches, search_from = [], 0
        while not (matches and matches[0] in self.ends) and self.read_on():
            matches = matches or self.find(selector, search_from, len(self.tags))
            search_from = len(self.tags)
        return matches[0] if matches else None

    def find(self, selector: Selector, start: int, end: int) -> list[int]:
        tags, (target_tag, css_class) = self.tags[start:end], selector
        indices = (
            [index for index, tag in enumerate(tags, start) if tag == target_tag]
            if target_tag in tags
            else []
        )
        if css_class is None:
            return indices
        return [
            index for index in indices if self.attribute(index, "class") == css_class
        ]

    def attribute(self, place: int, attr_name: str) -> str | None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.attributes[place] or "")
        }
        return unescape(attrs[attr_name]) if attr_name in attrs else None

    def values(self, spec: Each, parent: int) -> list:
        parent_end = self.ends.get(parent, len(self.tags))
        spans = [
            (start, self.ends.get(start, parent_end))
            for start in self.find(spec.selector, parent + 1, parent_end)
        ]
        if spec.attribute:
            return [self.attribute(start, spec.attribute) for start, _ in spans]
        if spec.count:
            tag_indices = self.find(Selector(spec.count), parent + 1, parent_end)
            return [
                bisect(tag_indices, end) - bisect(tag_indices, start)
                for start, end in spans
            ]
        texts = (
            [
                unescape(text) if "&" in text else text
                for text in self.texts[parent + 1 : parent_end + 1]
            ]
            if spans
            else []
        )
        return ["".join(texts[start - parent : end - parent]) for start, end in spans]


def parse_page(
    html: str | None, container: Selector, fields: dict[str, Each]
) -> dict[str, list] | None:
    """Extract ``fields`` from the page's first ``container`` element, or return None if there is no match."""
    parser = _PageParser(html or "")
    container_index = parser.first(container)
    return (
        None
        if container_index is None
        else {
            name: parser.values(spec, container_index) for name, spec in fields.items()
        }
    )


def parse_pages(
    pages: pa.Array, container: Selector, fields: dict[str, Each], kind: pa.DataType
) -> Iterator[pa.Array]:
    """Apply ``parse_page`` in bounded chunks, since Python strings use ten times the memory of Arrow strings."""
    records, n_chars = [], 0
    for page in pages:
        html = page.as_py()
        records.append(parse_page(html, container, fields))
        n_chars += len(html or "")
        if n_chars >= _CHUNK_CHARACTERS:
            yield pa.array(records, kind)
            records, n_chars = [], 0
    yield pa.array(records, kind)


def extract_fields(html: Column, container: Selector, **fields: Each) -> Column:
    """Return a struct with one array per field, in document order, or null if the container is missing."""
    result_type = pa.struct(
        {
            name: pa.list_(pa.int32() if spec.count else pa.string())
            for name, spec in fields.items()
        }
    )

    @arrow_udf(from_arrow_type(result_type))
    def extract_elements(pages: pa.Array) -> pa.Array:
        parsed = pa.concat_arrays(
            list(parse_pages(pages, container, fields, result_type))
        )
        pa.default_memory_pool().release_unused()
        return parsed

    limit_batches(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and reparses each page.
    return extract_elements.asNondeterministic()(html)
