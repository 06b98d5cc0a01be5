"""Chat formatting: repairing the roles of a conversation at least cost, then rendering it."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Roles that a turn may have after the repair, and what may follow: a conversation is an optional
# system turn, then user and assistant in alternation, ending with the assistant.
ROLES = ("system", "user", "assistant")
# The state is the last role written; the start is a state of its own.
START = 3
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
FINAL = 2
# Prices of the repairs.
MERGE, RELABEL, INSERT = 1.0, 2.5, 1.5
# Names that other exports give to the roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}

TEMPLATE = "<|{role}|>\n{text}\n"
MARK = re.compile(r"<(\\*)\|")


def escape_marks(text: str) -> str:
    """``text`` with a backslash more in each ``<|``, so that it cannot pass for the start of a turn; taking one out undoes it."""
    return MARK.sub(r"<\\\1|", text)


def _steps(known: int) -> list[tuple[int, int, float, str, tuple[int, ...]]]:
    """Ways to write a turn of role ``known`` (-1: unknown): state before, state after, price, repair, empty turns put before."""
    out = []
    for state in (START, 0, 1, 2):
        for role in range(3):
            relabel = 0.0 if role == known else RELABEL if known >= 0 else 0.1
            repair = "keep" if role == known else "relabel"
            if state == role:
                out.append((state, role, relabel + MERGE, "merge" if role == known else "relabel and merge", ()))
            if role in NEXT[state]:
                out.append((state, role, relabel, repair, ()))
            for between in NEXT[state]:
                if role in NEXT[between] and between != 0:
                    out.append((state, role, relabel + INSERT, repair, (between,)))
    return out


_STEPS = {known: _steps(known) for known in range(-1, 3)}


def repair_roles(roles: list[int]) -> tuple[float, list[tuple[int, str, tuple[int, ...]]], tuple[int, ...]]:
    """The cheapest legal form of a sequence of roles (-1: unknown).

    Returns its price; for each turn the role, the repair and the roles of empty
    turns put before it; and those put at the end.  Among equal prices the
    repair listed first for the turn wins, so a rerun gives the same.
    """
    prices, back = {START: 0.0}, []
    for known in roles:
        best: dict[int, tuple] = {}
        for before, after, price, repair, empty in _STEPS[known]:
            if before in prices and (after not in best or prices[before] + price < best[after][0] - 1e-9):
                best[after] = (prices[before] + price, before, repair, empty)
        back.append(best)
        prices = {state: entry[0] for state, entry in best.items()}
    # An open question gets an empty answer; a lone system turn an empty exchange.
    endings = {FINAL: (0.0, ()), 1: (INSERT, (2,)), 0: (2 * INSERT, (1, 2)), START: (0.0, ())}
    state = min(prices, key=lambda s: (prices[s] + endings[s][0], s))
    total, tail = prices[state] + endings[state][0], endings[state][1]
    turns = []
    for best in reversed(back):
        _, before, repair, empty = best[state]
        turns.append((state, repair, empty))
        state = before
    return total, turns[::-1], tail


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, repairs, cost, text`` for every conversation (``conv_id, turn, role, text``).

    Turns are taken by number, null first, and by text where numbers are equal.
    Exact repeats of a row count once.  Role names are read without regard to
    case, with common aliases; a null or unknown role costs almost nothing to
    label.  A null text is empty.  Rows without ``conv_id`` belong to no
    conversation and are left out; other columns are ignored.  ``text`` is legal:
    an optional system turn, then user and assistant in turn to the end.  Role marks
    inside a turn's text are escaped (:func:`escape_marks`).

    All turns of one conversation are rendered together, since the result is one
    text.  Spark sorts them, so only the conversation at hand is in memory.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "text", "role")
    number = {name: i for i, name in enumerate(ROLES)} | {alias: ROLES.index(role) for alias, role in ALIASES.items()}

    def render(conv_id: int, roles: list[str | None], texts: list[str | None]) -> tuple:
        cost, repaired, tail = repair_roles([number.get((r or "").strip().lower(), -1) for r in roles])
        parts: list[tuple[int, list[str]]] = []
        for (role, repair, empty), text in zip(repaired, texts, strict=True):
            parts += [(e, []) for e in empty]
            if "merge" in repair:
                parts[-1][1].append(escape_marks(text or ""))
            else:
                parts.append((role, [escape_marks(text or "")]))
        parts += [(e, []) for e in tail]
        changed = [f"{i}: {repair}" for i, (_, repair, _) in enumerate(repaired) if repair != "keep"]
        changed += [f"{i}: insert {ROLES[e]}" for i, (_, _, empty) in enumerate([*repaired, (0, "", tail)]) for e in empty]
        return conv_id, len(parts), sorted(changed, key=lambda c: int(c.split(":")[0])), cost, "".join(TEMPLATE.format(role=ROLES[r], text="\n".join(t)) for r, t in parts)

    def chats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "turns", "repairs", "cost", "text"]
        current, roles, texts = None, [], []
        for batch in batches:
            ids = batch["conv_id"].to_numpy()
            role, text = (batch[c].where(batch[c].notna(), None).to_numpy(object) for c in ("role", "text"))
            done = []
            edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)] if len(ids) else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if ids[a] != current:
                    if current is not None:
                        done.append(render(current, roles, texts))
                    current, roles, texts = ids[a], [], []
                roles.extend(role[a:b])
                texts.extend(text[a:b])
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([render(current, roles, texts)], columns=columns)

    return ordered.mapInPandas(chats, "conv_id long, turns int, repairs array<string>, cost double, text string")


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_chats(spark.read.parquet(posixpath.join(tables_dir, "conversations.parquet")))
