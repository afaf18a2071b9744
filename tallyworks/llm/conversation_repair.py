"""Cheapest repair of the turn structure of conversations.

A well-formed conversation is an optional system turn followed by pairs of a user
and an assistant turn.  For the cost of a repair only a conversation's signature
counts: a letter for each turn that tells its role and fault.  The signatures of
all conversations form an automaton minimised from the end, in which equal endings are one
node.  For every node and state of the grammar the cheapest way to the end is
computed once.

Spark sorts the signatures by their reversed text, so those with a common ending come one
after the other: a task keeps only the nodes of the current signature, takes over
the ones it shares with the next, and holds no more than one conversation's length.  The most frequent
signature spreads over several tasks, since the conversation's id takes part in the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_SPACE = " \t\n\x0b\x0c\r"
_ENDS = ".!?"

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Grammar states by what was last put out: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that can follow in each state (a system turn can also start a conversation), and the state it leads to.
_NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


class Step(NamedTuple):
    """The cheapest way on from a node and a state: its cost to the end, its first edit, and where that leads."""

    cost: float
    edit: str
    state: int
    node: Node | None  # None: the same node, no turn is used up


Node = tuple[Step, Step, Step, Step]


def _with_inserts(steps: list[Step]) -> Node:
    """Add the option to insert a turn.  Two inserts in a row lead on only from a state that cannot use the next turn better."""
    for state in (USER, ASSISTANT, START, SYSTEM):
        target = _NEXT[state][1]
        steps[state] = min(steps[state], Step(steps[target].cost + INSERT, "I", target, None), key=lambda step: step[:2])
    return tuple(steps)


END: Node = _with_inserts([Step(0, "", START, None), Step(float("inf"), "", SYSTEM, None), Step(float("inf"), "", USER, None), Step(0, "", ASSISTANT, None)])


def node_before(letter: str, rest: Node) -> Node:
    """The automaton node that reads ``letter`` and goes on with ``rest``.

    Of equally cheap ways the one with the alphabetically first edit is taken.  From one
    state, different ways begin with different edits, so this gives the first of all cheapest edit strings.
    """
    steps = []
    for state in range(4):
        ways = [Step(DELETE + rest[state].cost, "D", state, rest)]
        if letter != "x":
            extra, role = (TRUNCATED if letter.isupper() else 0), letter.lower()
            wanted, target = _NEXT[state]
            if role == "s" and state == START:
                ways.append(Step(extra + rest[SYSTEM].cost, "K", SYSTEM, rest))
            if role == wanted:
                ways.append(Step(extra + rest[target].cost, "K", target, rest))
            else:
                ways.append(Step(extra + REROLE + rest[target].cost, "R", target, rest))
        steps.append(min(ways, key=lambda step: step[:2]))
    return _with_inserts(steps)


def _edits(node: Node) -> str:
    edits, state = [], START
    while (step := node[state]).edit:
        edits.append(step.edit)
        node, state = step.node or node, step.state
    return "".join(edits)


class SharedEndings:
    """The automaton along one signature; the next one takes over the nodes of the common ending."""

    def __init__(self) -> None:
        self._nodes = [END]
        self._last, self._answer = "", (0, "")

    def solve(self, reversed_signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        if reversed_signature != self._last:
            shared = len(commonprefix([reversed_signature, self._last]))
            del self._nodes[shared + 1 :]
            for letter in reversed_signature[shared:]:
                self._nodes.append(node_before(letter, self._nodes[-1]))
            self._last, self._answer = reversed_signature, (int(self._nodes[-1][START].cost), _edits(self._nodes[-1]))
        return self._answer


def examine(turns: list[dict[str, Any]]) -> dict[str, Any]:
    """Signature and fault counts of one conversation, its turns in order.

    A turn is ``x`` in the signature when it must go (blank, or a repeat of an earlier role and text), else the initial of
    its role (``o`` for an unknown one), in upper case when the text breaks off.
    """
    letters, seen = [], set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        said = text.rstrip(_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in _ENDS else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    initials = [(turn["role"] or "")[:1] for turn in turns]
    known = {turn["turn"] for turn in turns if turn["turn"] is not None}
    return counts | {
        "signature": "".join(reversed(letters)),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
    }


def apply_edits(turns: list[dict[str, Any]], edits: str) -> list[dict[str, str]]:
    """The repaired turns: K keeps a turn, R gives it the role that fits, D deletes it, I inserts an empty one."""
    made, state, rest = [], START, iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else {"role": None, "text": ""}
        if edit == "D":
            continue
        if edit == "K" and state == START and turn["role"].startswith("s"):
            state = SYSTEM
        else:
            state = _NEXT[state][1]
        made.append({"role": turn["role"] if edit == "K" else _ROLES[state], "text": turn["text"]})
    return made


_EXAMINED = "struct<signature:string,gaps:long,blank:long,duplicate:long,truncated:long,illegal:long>"


def _examined(turns: pd.Series) -> pd.DataFrame:
    columns = ["signature", "gaps", "blank", "duplicate", "truncated", "illegal"]
    return pd.DataFrame([examine(rows) for rows in turns], columns=columns)


def _repaired(turns: pd.Series, edits: pd.Series) -> pd.Series:
    return pd.Series([apply_edits(rows, how) for rows, how in zip(turns, edits, strict=True)], dtype=object)


def _in_order() -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", "role", "text")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbouring turns whose roles may not follow each other); the ``cost`` of the repair; its ``audit``,
    an initial for each edit (Keep, Rerole, Delete, Insert); and ``repaired``, the turns after it.
    Blank and duplicate turns are always deleted; a truncated turn that stays adds to the cost.

    Turns are read by number, nulls first, then by role and text.  A null role is an unknown one and a null text is blank.  Rows without a ``conv_id``
    belong to no conversation and are left out.  No rows give no rows.  One conversation is one row of a task.
    """
    whole = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(_in_order().alias("_turns"))
    faults = whole.select("conv_id", pandas_udf(_examined, _EXAMINED)("_turns").alias("_found")).select("conv_id", "_found.*")
    ordered = faults.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature", "conv_id")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endings = SharedEndings()
        for batch in batches:
            found = [endings.solve(signature) for signature in batch["signature"]]
            yield batch.drop(columns="signature").assign(cost=[cost for cost, _ in found], audit=[edits for _, edits in found])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faults.drop("signature").schema)
    solved = ordered.mapInPandas(solve, f"{kinds}, cost long, audit string")
    return whole.join(solved, "conv_id").select(*solved.columns, pandas_udf(_repaired, "array<struct<role:string,text:string>>")("_turns", "audit").alias("repaired"))
