"""The load rules in plain Python, row by row, for comparison with the jobs on small tables."""

from __future__ import annotations

import re

from barkeep.schema import RECORD_FIELDS

NUMBER = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", re.ASCII)


def drink_id(record):
    """The id of a loadable record, else None."""
    text = (record["idDrink"] or "").strip()
    loadable = record["strInstructionsDE"] and NUMBER.fullmatch(text) and -(2**63) <= int(text) < 2**63
    return int(text) if loadable else None


def slots(record):
    """(name, amount) of the slots before the first empty one."""
    out = []
    for i in range(1, 16):
        if not record[f"strIngredient{i}"]:
            break
        out.append((record[f"strIngredient{i}"], record[f"strMeasure{i}"]))
    return out


def records(rows):
    """Feed rows as dictionaries in feed order, each record once."""
    unique = {(r.fetched_at, r.source_seq, r.source_pos): r.asDict() for r in rows}
    return [unique[k] for k in sorted(unique)]


def content(record):
    return {f: record[f] for f in RECORD_FIELDS if f != "idDrink"}
