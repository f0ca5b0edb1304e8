"""A plain single-slot state machine, the model the pairing operators are
checked against: rows of one key in arrival order, one waiting slot."""

from __future__ import annotations


def walk(rows, timeout=None):
    """``rows``: dicts with ``side`` ('fare'/'ride'), ``id`` and, with a
    timeout, ``t`` (event time) and ``wm`` (watermark at arrival), already in
    arrival order.  Returns (pairs as (fare id, ride id), status by id)."""
    slot = None
    pairs, status = [], {}
    for row in rows:
        if slot is not None and timeout is not None and row["wm"] is not None \
                and slot["t"] + timeout <= row["wm"]:
            status[slot["id"]] = "expired"
            slot = None
        if slot is None:
            slot = row
        elif slot["side"] == row["side"]:
            status[slot["id"]] = "replaced"
            slot = row
        else:
            fare, ride = (slot, row) if slot["side"] == "fare" else (row, slot)
            pairs.append((fare["id"], ride["id"]))
            status[slot["id"]] = status[row["id"]] = "matched"
            slot = None
    if slot is not None:
        status[slot["id"]] = "unmatched"
    return pairs, status
