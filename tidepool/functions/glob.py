"""Channel-name glob patterns as anchored regular expressions.

Rules: ``*`` matches any run of characters (including none, ``:`` and ``.``), ``?`` exactly one
character, ``[abc]`` one listed character (``[!abc]`` / ``[^abc]`` one unlisted character);
everything else matches itself, case-sensitively, and the
pattern must cover the whole name.
"""

from __future__ import annotations

import re

#: A class needs at least one member: ``[]`` is plain text, and ``[!]`` lists ``!``.
_CLASS = re.compile(r"\[(?P<not>[!^](?=[^\]]))?(?P<members>[^\]]+)\]", re.DOTALL)
_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def glob_to_regex(pattern: str) -> str:
    """Translate a glob pattern into an anchored Java/Python regular expression."""
    out = ["^"]
    i = 0
    while i < len(pattern):
        listed = _CLASS.match(pattern, i)
        if listed:
            members = "".join(_members(low, high) for low, high in _MEMBER.findall(listed["members"]))
            out.append(f"[{'^' if listed['not'] else ''}{members}]")
            i = listed.end()
            continue
        out.append({"*": "(?s:.*)", "?": "(?s:.)"}.get(pattern[i]) or re.escape(pattern[i]))
        i += 1
    out.append(r"\z")
    return "".join(out)


def _members(low: str, high: str) -> str:
    """One character of a class, or a range, whose ends may come in either order."""
    ends = sorted({low, high or low})
    return "-".join(end if end.isalnum() else "\\" + end for end in ends)


def glob_matches(pattern: str, name: str) -> bool:
    """Plain-Python check of the same rules, for small lists and tests."""
    return re.fullmatch(glob_to_regex(pattern)[1:-2], name) is not None
