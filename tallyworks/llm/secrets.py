"""Secret scan that reads assignments the way a parser would.

Beside fixed patterns, each text is lexed into name-literal pairs as source code
and configuration files write them (``name = "literal"``, ``name: literal``,
``"name" => 'literal'``).  Literals are kept as constants, so that a secret that
reaches a sensitive name by another name, or in parts joined with ``+``, is found
where it is written.  A literal counts when the name it ends up in is sensitive and
the literal looks drawn at random rather than spelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: Fixed patterns by kind, with the group that must have the given length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: The same runs as the last pattern keeps, found without stopping at every short one.
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = (*(kind for kind, *_ in PATTERNS), "literal")

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"',;+(){}\[\]]++)"""
_PAIR = re.compile(
    rf"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["']?\]?[ \t]*+(?::=|=>|=(?!=)|:(?!//))[ \t]*+({_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*+)"""
)
_TERMS = re.compile(_TERM)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

#: How far a word in a name marks its value as secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "key": 0.6, "auth": 0.6, "signature": 0.5, "salt": 0.5,
}
_PLACEHOLDER = re.compile(r"x{4}|\*{3}|change|example|sample|dummy|placeholder|your[_-]", re.I)
#: One character less than the longest text that the pattern above finds.
_REACH = 10
#: Text that only names values to be filled in, such as ``${NAME}``, ``%NAME%``, ``<name>`` or ``{{name}}``; a password may hold the same characters.
_FILLED_IN = re.compile(r"(?:[/:@.,_-]*+(?:\$?\{\{?[^{}]*\}\}?|\$\([^()]*\)|\$[A-Z_][A-Z0-9_]*+|%[A-Za-z_]\w*%|%\(\w+\)s|<[%\w.:/-]+>))+[/:@.,_-]*")
#: A name or a path of names, as unquoted code reads them.
_NAME_PATH = re.compile(r"[A-Za-z_]\w*(?:(?:\.|::|->)[A-Za-z_]\w*)*")
#: Unquoted code that reads a variable or names a type.
_EXPRESSION = re.compile(r"\$[A-Za-z_]\w*(?:(?:->|::|\.)\$?\w+)*|[A-Za-z_][\w.:]*<[\w.:<>*&?]*>\w*")


def name_score(name: str) -> float:
    """The strongest sensitive word among the parts of an identifier."""
    words = [part.lower() for part in _PARTS.findall(name)]
    return max((SENSITIVE.get(word, 0.0) for word in [*words, *map("".join, zip(words, words[1:], strict=False))]), default=0.0)


def _is_code(word: str, following: str) -> bool:
    """Whether an unquoted word is code rather than a value: a call, a lookup, a type or variable, or a name made of words.

    A name's words are spelled (``sha256Digest``, ``user_id_2024``), while the letters of a random value change case and meet digits all the time.
    """
    if following in ("(", "[") or _EXPRESSION.fullmatch(word):
        return True
    spelled = [part for part in _PARTS.findall(word) if part.isalpha()]
    return bool(_NAME_PATH.fullmatch(word)) and sum(map(len, spelled)) >= 2.5 * len(spelled)


def literal_score(literal: str) -> float:
    """0 for short, spelled or placeholder text, up to 1 for text that looks random."""
    return _Value.of(literal, (0, len(literal))).score()


@dataclass(frozen=True, eq=False, slots=True)
class _Value:
    """What a name was given: enough of its text to score it, and where its literals stand.

    A value put together from others links to them, so a text that is built up
    line by line costs no more than its lines.
    """

    counts: Counter[str]
    head: str
    tail: str
    spelled: bool
    filled_in: bool
    parts: tuple[_Value | tuple[int, int], ...]

    @classmethod
    def of(cls, text: str, span: tuple[int, int]) -> _Value:
        spelled = " " in text or bool(_PLACEHOLDER.search(text))
        return cls(Counter(text), text[:_REACH], text[-_REACH:], spelled, bool(_FILLED_IN.fullmatch(text)), (span,))

    def __add__(self, other: _Value) -> _Value:
        return _Value(
            self.counts + other.counts,
            (self.head + other.head)[:_REACH],
            (self.tail + other.tail)[-_REACH:],
            self.spelled or other.spelled or bool(_PLACEHOLDER.search(self.tail + other.head)),
            self.filled_in and other.filled_in,
            (self, other),
        )

    def score(self) -> float:
        length = self.counts.total()
        if length < 8 or self.spelled or self.filled_in:
            return 0.0
        shares = [n / length for n in self.counts.values()]
        entropy = -sum(share * math.log2(share) for share in shares if share)
        mixed = any(map(str.isdigit, self.counts)) and any(map(str.isalpha, self.counts))
        return min(1.0, entropy / 3.5) * (1.0 if mixed else 0.4)


def assigned_literals(text: str, least: float = 0.5) -> list[tuple[int, int]]:
    """Where the literals stand that sensitive names are given, by name or through other names."""
    constants: dict[str, _Value] = {}
    found: set[_Value | tuple[int, int]] = set()
    for pair in _PAIR.finditer(text):
        values = []
        for term in _TERMS.finditer(text, pair.start(2), pair.end(2)):
            word = term.group()
            if word[0] in "\"'":
                values.append(_Value.of(word[1:-1], (term.start() + 1, term.end() - 1)))
            elif known := constants.get(word.strip("${}")):
                values.append(known)
            elif not _is_code(word, text[term.end() : term.end() + 1]):
                values.append(_Value.of(word, term.span()))
        name = pair.group(1)
        if not values:
            constants.pop(name, None)
            continue
        constants[name] = value = reduce(add, values)
        weight = name_score(name)
        if weight and weight * value.score() >= least:
            todo: list[_Value | tuple[int, int]] = [value]
            while todo:
                part = todo.pop()
                if part not in found:
                    found.add(part)
                    todo += part.parts if isinstance(part, _Value) else ()
    return sorted(part for part in found if isinstance(part, tuple) and part[0] < part[1])


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start, then kind in the order of ``KINDS``.

    Offsets count code points and the end is exclusive.  Literals inside the span of a fixed pattern are not reported again.
    """
    found = []
    for kind, pattern, group, least in PATTERNS:
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), match.end(), kind))
    if "=" in text or ":" in text:
        fixed = sorted(found)
        at = reach = 0  # how far the fixed spans go that begin no later than the literal
        for start, end in assigned_literals(text):
            while at < len(fixed) and fixed[at][0] <= start:
                reach = max(reach, fixed[at][1])
                at += 1
            if end > reach:
                found.append((start, end, "literal"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(text: Column | str) -> Column:
    """Secrets of each whole text as an array of ``(kind, start, end)``; none for a null or empty text."""

    @pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [[{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text)] if text else [] for text in batch],
                dtype=object,
            )

    return spans(text)
