"""A plain-Python, batch-at-a-time statement of the Type 2 merge rules.

It is slow and obviously sequential on purpose: the Spark operators are
checked against it.
"""

from __future__ import annotations

from collections import defaultdict

KEY = "customer_unique_id"
ATTRS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
TRACKED = ["customer_city", "customer_state"]
PICK = ["customer_id", "customer_zip_code_prefix", "customer_city", "customer_state", "extracted_at"]


def _nulls_first(v):
    return (v is not None, v)


def _pick(rows):
    return min(rows, key=lambda r: tuple(_nulls_first(r[c]) for c in PICK))


def merge_batch(dim, staged, batch_ts, null_safe=False, dedupe_first=False):
    """Apply one batch to ``dim`` (a list of dicts) and return the new list."""
    dim = [dict(r) for r in dim]
    max_sk = max((r["customer_sk"] for r in dim), default=0)
    groups = defaultdict(list)
    for r in staged:
        groups[r[KEY]].append(r)
    for row in dim:
        if not row["is_current"] or row[KEY] is None or row[KEY] not in groups:
            continue
        rows = groups[row[KEY]]
        if dedupe_first:
            rows = [_pick(rows)]
        changed = False
        for s in rows:
            for c in TRACKED:
                a, b = row[c], s[c]
                if null_safe:
                    changed |= a != b
                elif a is not None and b is not None and a != b:
                    changed = True
        if changed:
            row["expiry_date"] = batch_ts
            row["is_current"] = False
    current_keys = {r[KEY] for r in dim if r["is_current"] and r[KEY] is not None}
    fresh = []
    for k in sorted(groups, key=_nulls_first):
        if k is not None and k in current_keys:
            continue
        p = _pick(groups[k])
        fresh.append({a: p[a] for a in ATTRS})
    for i, v in enumerate(fresh, start=1):
        v.update(customer_sk=max_sk + i, effective_date=batch_ts, expiry_date=None, is_current=True)
        dim.append(v)
    return dim


def replay(rows, batch_of, null_safe=False, dedupe_first=False):
    """Fold ``merge_batch`` over the batches of ``rows`` in ascending order."""
    batches = defaultdict(list)
    for r in rows:
        batches[batch_of(r)].append(r)
    dim = []
    for b in sorted(batches):
        dim = merge_batch(dim, batches[b], b, null_safe, dedupe_first)
    return dim
