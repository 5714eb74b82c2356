"""Extract anchors and badge text from stored, pre-rendered HTML.

Pages are scanned left to right, consuming each tag, comment, script or style as one token, so
tag-like text inside them never matches. Possessive quantifiers avoid backtracking and recursion
regardless of page length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, bind_once, string_array
from rollbook.functions.text import trim_whitespace

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG_REST = rf"(?:[^>=]++|=\s*+{_VALUE})*+(?:>|\z)"
_HIDDEN = (
    r"<!--.*?(?:-->|\z)"
    rf"|<script{_NAME_END}.*?(?:</script{_NAME_END}{_TAG_REST}|\z)"
    rf"|<style{_NAME_END}.*?(?:</style{_NAME_END}{_TAG_REST}|\z)"
)
_MARKUP = rf"(?>{_HIDDEN}|</?[a-z]{_TAG_REST})"

_NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\xa0",
}
_REPLACEMENT_CHARACTER = "\ufffd"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a regex that matches a start tag up to the value of the first ``attribute`` in it."""
    other_attributes = rf"(?:[\s/]++|(?!{attribute}[\s/>=]){_ATTRIBUTE})*+"
    return rf"<{tag}{_NAME_END}{other_attributes}{attribute}\s*+=\s*+"


def _extract_elements(
    html: ColumnOrName, start_pattern: str, end_pattern: str
) -> Column:
    """Extract each visible element matching ``start_pattern``, with its content up to the ``end_pattern`` tag."""
    element_pattern = rf"{start_pattern}{_TAG_REST}(?<=>)(?:[^<]++|(?!{end_pattern}{_NAME_END})(?:{_MARKUP}|<))*+"
    scan_pattern = (
        rf"(?is)\G(?:[^<]++|(?!{start_pattern})(?:{_MARKUP}|<))*+({element_pattern})"
    )
    return F.regexp_extract_all(html, F.lit(scan_pattern), 1)


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.format_string("0000FEFF%08X", code_point))
    return F.when(is_valid, F.decode(utf32, "UTF-32")).otherwise(_REPLACEMENT_CHARACTER)


def _decode_entity(piece: Column) -> Column:
    entity_map = F.map_from_arrays(
        string_array(_NAMED_ENTITIES), string_array(_NAMED_ENTITIES.values())
    )
    hexadecimal = F.conv(
        F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]{1,6});", 1), 16, 10
    )
    decimal = F.regexp_extract(piece, "^&#0*([0-9]{1,7});", 1)
    return F.when(
        piece.rlike("^&#(?:[0-9]+|[xX][0-9a-fA-F]+);"),
        bind_once(F.coalesce(hexadecimal, decimal).try_cast("int"), _decode_code_point),
    ).otherwise(F.coalesce(F.try_element_at(entity_map, piece), piece))


def decode_entities(text: Column) -> Column:
    """Decode numeric and five common named HTML entities in a single pass: ``&amp;lt;`` becomes ``&lt;``."""

    def decode(value: Column) -> Column:
        tokens = F.regexp_extract_all(value, F.lit(r"&#?\w++;|[^&]++|&"), 0)
        decoded = F.array_join(F.transform(tokens, _decode_entity), "")
        return F.when(value.contains("&"), decoded).otherwise(value)

    return bind_once(text, decode)


def anchors(html: ColumnOrName) -> Column:
    """Extract the raw HTML of each ``a`` element with a non-empty ``href``, in document order.

    An element ends at its closing tag or, if unclosed, at the next ``a`` or the end of the page.
    """
    return _extract_elements(
        html,
        _attribute_prefix_pattern("a", "href") + f"""(?!""|''|>){_VALUE}""",
        "</?a",
    )


def anchor_href(anchor: ColumnOrName) -> Column:
    """Extract the decoded ``href`` of an element returned by :func:`anchors`."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return decode_entities(
        F.regexp_extract(
            anchor, "(?i)^" + _attribute_prefix_pattern("a", "href") + value_pattern, 1
        )
    )


def element_text(element: ColumnOrName) -> Column:
    """Strip an element's markup, decode entities, then trim whitespace."""
    return trim_whitespace(
        decode_entities(F.regexp_replace(element, f"(?is){_MARKUP}", ""))
    )


def span_text(html: ColumnOrName, span_id: str) -> Column:
    """Extract the text of the first ``span`` with exactly this id; null if there is none."""
    id_pattern = f"(?-i:{re.escape(span_id)})"
    start_pattern = (
        _attribute_prefix_pattern("span", "id")
        + rf"""(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}(?=[\s>]))"""
    )
    return element_text(F.get(_extract_elements(html, start_pattern, "</span"), 0))
