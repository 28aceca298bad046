"""Brute-force sequential replay of staged batches, the rule the loads must reproduce."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal


def fits_5_2(x):
    if x is None:
        return None
    r = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) <= Decimal("999.99") else None


def replay(stored_keys, rows, key, bad, repeat_is_bad):
    """rows: dicts with batch_id; returns (inserted rows, rejected batch ids)."""
    known = set(stored_keys)
    inserted, rejected = [], []
    for b in sorted({r["batch_id"] for r in rows}):
        batch = [r for r in rows if r["batch_id"] == b]
        new = [r for r in batch if key(r) is None or key(r) not in known]
        counts = Counter(key(r) for r in new if key(r) is not None)
        faulty = any(bad(r) for r in new) or (repeat_is_bad and any(c >= 2 for c in counts.values()))
        if faulty:
            rejected.append(b)
            continue
        inserted.extend(new)
        known.update(key(r) for r in new if key(r) is not None)
    return inserted, rejected


def too_long(s, n):
    return s is not None and len(s) > n
