"""Fallback JSON parser with no depth or length limits, for input that Spark's parser rejects."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

# Scalars are stored as raw tokens, arrays as lists, and objects as {key: (key token, value)}.
Node = str | list | dict

TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN = re.compile(rf"({_STRING}|{_NUMBER}|true|false|null)|[^ \t\r\n]")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def parse(text: str) -> Node | None:
    """Parse exactly one JSON value, or return None. Duplicate keys keep their last value."""
    tokens = ((match[0], match.lastindex) for match in _TOKEN.finditer(text))
    root: list[Node] = []
    stack, prev_token = [root], ","
    for token, is_scalar in tokens:
        parent = stack[-1]
        expects_value = prev_token in (",", "[", "{")
        if (
            parent is not root
            and token == _CLOSING_BRACKETS[type(parent)]
            and prev_token != ","
        ):
            stack.pop()
        elif expects_value:
            if isinstance(parent, dict):
                key, (colon, _) = token, next(tokens, ("", None))
                if not (is_scalar and key[0] == '"' and colon == ":"):
                    return None
                token, is_scalar = next(tokens, ("", None))
            node = token if is_scalar else {"[": [], "{": {}}.get(token)
            if node is None:
                return None
            if isinstance(parent, dict):
                parent[json.loads(key)] = key, node
            else:
                parent.append(node)
            if not is_scalar:
                stack.append(node)
        elif token != "," or parent is root:
            return None
        prev_token = token
    return root[0] if root and len(stack) == 1 else None


def render(node: Node) -> str:
    """Serialize a node as single-line JSON, preserving string and number literals verbatim."""
    tokens, stack = [], [node]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            tokens.append(node)
        elif isinstance(node, list):
            items = [part for item in node for part in (",", item)]
            stack += reversed(["[", *items[1:], "]"])
        else:
            members = [
                part for key, value in node.values() for part in (",", key, ":", value)
            ]
            stack += reversed(["{", *members[1:], "}"])
    return "".join(tokens)


def walk(node: Node, path: str) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of the node and each of its descendants."""
    stack = [(path, node)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, str):
            yield path, TYPE_BY_FIRST_CHAR.get(node[0], "number")
        elif isinstance(node, list):
            yield path, "array"
            stack += [(f"{path}[]", item) for item in node]
        else:
            yield path, "object"
            stack += [(f"{path}.{name}", value) for name, (_, value) in node.items()]
