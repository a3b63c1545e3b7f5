"""XML helpers for the brute-force reference implementations, using a different parser from the library's."""

from __future__ import annotations

import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError


def parse_xml_root(payload, tag):
    try:
        root = minidom.parseString(payload or "").documentElement
    except ExpatError:
        return None
    return root if root.tagName == tag else None


def find_elements(element, *path):
    """Return the elements at a tag path. A step may also filter on the ``name`` attribute, as in ``lst:error``."""
    matches = [element]
    for tag, _, name in (step.partition(":") for step in path):
        children = [
            child
            for parent in matches
            for child in parent.childNodes
            if child.nodeName == tag
        ]
        matches = [
            child
            for child in children
            if not name or child.getAttribute("name") == name
        ]
    return matches


def texts(element, *path):
    return [
        "".join(node.data for node in match.childNodes)
        for match in find_elements(element, *path)
    ]


def first(element, *path, read=str, default=None):
    return next(map(read, texts(element, *path)), default)


def as_int(text):
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def get_update_status(update):
    if update is None:
        return "malformed"
    if not all(first(doc, "field:id") for doc in find_elements(update, "add", "doc")):
        return "missing_id"
    return (
        "ok"
        if all(query.strip(" \t\r\n") for query in texts(update, "delete", "query"))
        else "empty_query"
    )
