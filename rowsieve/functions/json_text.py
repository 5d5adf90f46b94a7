"""Fallback parsing for JSON that Spark's parser rejects, would alter, or finds too large.

Spark's parser limits document size, nesting depth, and the length of numbers, keys and strings. It
also rounds numbers with an exponent and loses unpaired surrogates. Such input is still valid JSON,
so this module validates it without those limits and rewrites it into chunks that Spark can parse.
Values that must be preserved are wrapped as marker-tagged strings, which `json_values.unwrap_json`
restores to the original.
"""

from __future__ import annotations

import hashlib
import json
import re
import secrets
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Randomly generated per process so that producers cannot forge it. It never appears in output. The
# suffix letter tags a wrapped number (n), deeply nested value (d), key (k) or string (s), a string
# chunk boundary (j) or string end (e), or a quote (q), backslash (b) or Unicode escape (u).
MARKER = f"v{secrets.token_hex(8)}"

# VARIANT stores up to 38 digits exactly. The other values are well below the parser's limits.
LONGEST_NUMBER = 38
LONGEST_KEY = 10_000
LONGEST_STRING = 5_000_000
DEEPEST = 100

# These patterns work in both Java and Python. The last two may match false positives.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
INEXACT_NUMBER_PATTERN = (
    rf"[0-9](?:[0-9.]{{{LONGEST_NUMBER}}}|[eE][+-]?[0-9]++\s*+(?:[,\]}}]|$))"
)
LONE_SURROGATE_PATTERN = (
    r"\\u[dD](?:[89abAB]..(?!\\u[dD][c-fC-F])|[c-fC-F](?<![^\\]\\u[dD][89abAB]..\\u..))"
)

WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
TOKEN_PATTERN = re.compile(rf'{STRING_PATTERN}|[\[\]{{}},:]|[^\s"\[\]{{}},:]+')
_NEEDS_REWRITE_PATTERN = re.compile(
    f"{INEXACT_NUMBER_PATTERN}|{LONE_SURROGATE_PATTERN}"
)
_ESCAPE_PATTERN = re.compile(
    r"\\ud[89ab]..\\ud[c-f]..|\\u(d[89a-f]..)|\\.", re.IGNORECASE
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def _reject_constant(name: str):
    raise ValueError(f"{name} is not standard JSON")


class JsonScanner:
    """Finds the end offset of standard JSON values, with no limit on depth or number length."""

    def __init__(self) -> None:
        decoder = json.JSONDecoder(
            parse_constant=_reject_constant, parse_int=len, parse_float=len
        )
        self._decode = decoder.raw_decode

    def value_end(self, text: str, start: int = 0) -> int:
        """Return the offset just past the value at `start`. Raises `ValueError` on invalid JSON."""
        try:
            return self._decode(text, start)[1]
        except RecursionError:
            return self.walk(text, start)

    def walk(self, text: str, pos: int = 0) -> int:
        """Slower, iterative version of `value_end` that tracks brackets on an explicit stack."""
        bracket_stack: list[str] = []
        while True:
            if bracket_stack and bracket_stack[-1] == "}":
                _consume_char('"', text, pos)
                pos = _consume_char(
                    ":",
                    text,
                    WHITESPACE_PATTERN.match(text, self._decode(text, pos)[1]).end(),
                )
            if closing_bracket := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
                bracket_stack.append(closing_bracket)
                pos = end = WHITESPACE_PATTERN.match(text, pos + 1).end()
                if not text.startswith(closing_bracket, pos):
                    continue
            else:
                end = self._decode(text, pos)[1]
            while bracket_stack and text.startswith(
                bracket_stack[-1], pos := WHITESPACE_PATTERN.match(text, end).end()
            ):
                bracket_stack.pop()
                end = pos + 1
            if not bracket_stack:
                return end
            pos = _consume_char(",", text, pos)


def _consume_char(expected: str, text: str, pos: int) -> int:
    if not text.startswith(expected, pos):
        raise json.JSONDecodeError(f"Expecting {expected}", text, pos)
    return WHITESPACE_PATTERN.match(text, pos + 1).end()


def _encode_string(token: str) -> str:
    if len(token) <= LONGEST_STRING:
        return token
    text, chunks = json.loads(token), []
    for pos in range(0, len(text), LONGEST_STRING):
        suffix = "j" if pos + LONGEST_STRING < len(text) else "e"
        chunks.append(json.dumps(text[pos : pos + LONGEST_STRING] + MARKER + suffix))
    return f'{{"{MARKER}s":[{",".join(chunks)}]}}'


def _wrap_value(kind: str, text: str) -> str:
    escaped = '"' + text.replace("\\", f"{MARKER}b").replace('"', f"{MARKER}q") + '"'
    return f'{{"{MARKER}{kind}":{_encode_string(escaped)}}}'


def _mark_lone_surrogate(escape: re.Match) -> str:
    return f"{MARKER}u{escape[1].lower()}" if escape[1] else escape[0]


def _encode_scalar(token: str, exact: bool) -> str:
    if token[0] == '"':
        return _encode_string(
            _ESCAPE_PATTERN.sub(_mark_lone_surrogate, token) if exact else token
        )
    if token[-1].isdigit() and (len(token) > LONGEST_NUMBER or "e" in token.lower()):
        return (
            _wrap_value("n", token)
            if exact
            else f"{float(token):.17e}".replace("inf", "1e999")
        )
    return token


def within_limits(value: str, exact: bool = False) -> str:
    """Wrap oversized keys and strings and deeply nested values so Spark can parse the valid JSON.

    If `exact` is true, also wrap numbers and escapes that the parser would alter. Otherwise,
    oversized numbers are rounded to the nearest double.
    """
    may_exceed_depth = value.count("[") + value.count("{") > DEEPEST
    if not (
        may_exceed_depth
        or len(value) > LONGEST_KEY
        or _NEEDS_REWRITE_PATTERN.search(value)
    ):
        return value
    tokens = TOKEN_PATTERN.findall(value)
    output = []
    nested_tokens = []
    depth = 0
    for token, next_token in zip(tokens, [*tokens[1:], ""], strict=True):
        depth += token in ("[", "{")
        if depth > DEEPEST:
            nested_tokens.append(token)
        elif next_token == ":" and len(token) > LONGEST_KEY < len(
            key := json.loads(token)
        ):
            hashed_key = f"{MARKER}k{hashlib.sha256(key.encode(errors='surrogatepass')).hexdigest()}"
            output.append(
                f'"{hashed_key}a":{_encode_scalar(token, exact)},"{hashed_key}b"'
            )
        else:
            output.append(_encode_scalar(token, exact))
        depth -= token in ("]", "}")
        if nested_tokens and depth == DEEPEST:
            output.append(_wrap_value("d", "".join(nested_tokens)))
            nested_tokens = []
    return "".join(output)


def _iter_array_elements(text: str, start: int) -> Iterator[str]:
    """Yield the elements of the array at `start`. Raises on invalid JSON or trailing content."""
    scanner = JsonScanner()
    pos = WHITESPACE_PATTERN.match(text, start + 1).end()
    has_next = not text.startswith("]", pos)
    while has_next:
        end = scanner.value_end(text, pos)
        yield text[pos:end]
        pos = WHITESPACE_PATTERN.match(text, end).end()
        if has_next := text.startswith(",", pos):
            pos = WHITESPACE_PATTERN.match(text, pos + 1).end()
    if _consume_char("]", text, pos) < len(text):
        raise ValueError("not one JSON array")


def in_pieces(text: str, piece_size: int, exact: bool = False) -> list[str] | None:
    """Split `text` into chunks Spark can parse, or return None if it is not a single JSON value.

    An array is split into smaller arrays. Any other value is returned as one chunk.
    """
    start = WHITESPACE_PATTERN.match(text).end()
    try:
        if not text.startswith("[", start):
            is_single_value = WHITESPACE_PATTERN.fullmatch(
                text, JsonScanner().value_end(text, start)
            )
            return [within_limits(text, exact)] if is_single_value else None
        chunks, elements, size = [], [], 0
        for element in _iter_array_elements(text, start):
            elements.append(within_limits(element, exact))
            if (size := size + len(elements[-1])) >= piece_size:
                chunks.append(f"[{','.join(elements)}]")
                elements, size = [], 0
        return [*chunks, f"[{','.join(elements)}]"]
    except ValueError:
        return None


def vectorize_skipping_nulls(
    func: Callable, result_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    """Vectorize `func` for a mostly null Arrow column. Null values are skipped and remain null."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for i in texts.is_valid().to_numpy(zero_copy_only=False).nonzero()[0].tolist():
            results[i] = func(texts[i].as_py())
        return pa.array(results, result_type)

    return apply_to_batch
