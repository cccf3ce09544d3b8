"""Preprocess JSON to fit the limits of Spark's parser and avoid precision loss.

The parser rejects an entire document for one oversized key, string or number, or for deep nesting,
and it rounds long numbers. The scanner rewrites such a document so that the result is valid if and
only if the original is. It is non-recursive and uses only built-in functions, so it can be
evaluated lazily in a conditional branch at no cost to documents that do not need it.

All functions here take and return SQL expression strings.
"""

from __future__ import annotations

from uuid import uuid4

# Sentinels are randomly generated at import time so they cannot collide with input data.
NUMBER_MARK = f"<{uuid4().hex}>"
OMITTED = f"omitted-{uuid4().hex}"

# The parser's key and string length limits, and a depth slightly below its nesting limit.
_MAX_NAME = 50_000
_MAX_STRING = 20_000_000
_LAYER_DEPTH = 990

# Matches the end of a number that would not round-trip: over 38 digits, beyond a double's
# precision or range, or with an all-zero fraction such as 10.0.
_LOSSY_NUMBER_PATTERN = (
    r"\d(?:[\d.]{38}|[\d.]{17}[eE][-+]?\d++|[eE][-+]?\d{3,}+|\.0++)\s*+(?:[,\]}]|\z)"
)
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'
_TOKEN_PATTERN = (
    rf'(?s)(?:{_QUOTED_STRING_PATTERN}|[-+.\w]++)(?:[ \t\r\n]*+:)?|[^-+.\w"]++'
)
_BRACKET_SEGMENT_PATTERN = (
    rf'(?s)[\[\]{{}}](?:{_QUOTED_STRING_PATTERN}|[^"\[\]{{}}]++)*+'
)
_VALID_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"


def has_lossy_number(text: str) -> str:
    """Check whether parsing might alter a number. String contents can cause false positives."""
    return f"{text} RLIKE r'{_LOSSY_NUMBER_PATTERN}'"


def sanitize_tokens(text: str) -> str:
    """Replace oversized keys and strings with ``OMITTED`` and lossy numbers with tagged strings."""
    return rf"""array_join(transform(regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0), token -> CASE
        WHEN octet_length(token) > IF(endswith(token, ':'), {_MAX_NAME}, {_MAX_STRING})
            AND token RLIKE r'{_VALID_STRING_PATTERN}'
        THEN IF(endswith(token, ':'), '"{OMITTED}":', '"{OMITTED}"')
        WHEN token RLIKE r'{_VALID_NUMBER_PATTERN}' AND {has_lossy_number("token")}
        THEN '"{NUMBER_MARK}' || regexp_replace(token, r'\.0++\z', '.0') || '{NUMBER_MARK}"'
        ELSE token
    END), '')"""


def restore_numbers(text: str) -> str:
    """Restore the number literals that ``sanitize_tokens`` encoded as tagged strings."""
    marker = NUMBER_MARK
    return (
        f"""replace(replace(replace({text}, '"{marker}'), '{marker}"'), '{marker}')"""
    )


def flatten_deep_nesting(unclosed_array: str) -> str:
    """Move deeply nested values to the end of a JSON array that has no closing bracket yet.

    Each leaves an ``[OMITTED]`` placeholder, so the parser still validates every character. No
    stack is needed: if the bracket at index ``at`` is opening bracket number ``n``, then ``at - n``
    closing brackets precede it.
    """

    def build_segment(depth: str, text: str, sort_offset: int = 0) -> str:
        layer = f"({depth}) DIV {_LAYER_DEPTH}"
        return f"named_struct('layer', {layer}, 'at', 2 * b.at + {sort_offset}, 'text', {text})"

    is_opening = "left(b.text, 1) IN ('[', '{')"
    open_depth = "2 * n + 1 - b.at"
    close_depth = "b.at - 2 * n"
    segments = f"regexp_extract_all({unclosed_array}, r'{_BRACKET_SEGMENT_PATTERN}', 0)"
    opening = build_segment(
        open_depth, f"IF(({open_depth}) % {_LAYER_DEPTH} = 0, ',', '') || b.text"
    )
    closing = build_segment(close_depth, "left(b.text, 1)")
    placeholder = f"""IF(({close_depth}) % {_LAYER_DEPTH} = 0, '["{OMITTED}"]', '')"""
    trailing = build_segment(
        f"{close_depth} - 1", f"{placeholder} || substr(b.text, 2)", sort_offset=1
    )
    return f"""transform(
        array(transform({segments}, (piece, at) -> named_struct('at', at, 'text', piece))),
        brackets -> array_join(sort_array(concat(
            transform(filter(brackets, b -> {is_opening}), (b, n) -> {opening}),
            flatten(transform(
                filter(brackets, b -> NOT {is_opening}), (b, n) -> array({closing}, {trailing})
            ))
        )).text, '')
    )[0]"""
