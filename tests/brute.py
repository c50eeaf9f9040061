"""Plain-Python restatements of the landed-line rules, used as test oracles."""

from __future__ import annotations

import json
import re
from collections import Counter

COLUMNS = ["userid", "sessionid", "action", "url", "logtime", "payment_method", "logdate", "location"]
_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


def _reject_constant(name):
    raise ValueError(name)


def classify(line: str):
    """Returns (reason, pairs): reason None for a loadable line."""
    if line is None or _BLANK.fullmatch(line):
        return "blank", None
    try:
        value = json.loads(line, object_pairs_hook=lambda p: ("obj", p), parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not (isinstance(value, tuple) and value and value[0] == "obj"):
        return "not_object", None
    pairs = value[1]
    keys = [k for k, _ in pairs]
    if len(set(keys)) < len(keys) or len({k.lower() for k in keys}) < len(keys):
        return "duplicate_key", pairs
    return None, pairs


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, tuple) and v and v[0] == "obj":
        return json.dumps(dict(v[1]), separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def fields(pairs) -> dict:
    lowered = {k.lower(): v for k, v in pairs}
    return {c: _text(lowered.get(c)) for c in COLUMNS}


def loaded_rows(lines) -> Counter:
    out = Counter()
    for _, _, line in lines:
        reason, pairs = classify(line)
        if reason is None:
            f = fields(pairs)
            out[tuple(f[c] for c in COLUMNS)] += 1
    return out


def quarantine(lines) -> Counter:
    out = Counter()
    for line_id, batch, line in lines:
        reason, _ = classify(line)
        if reason is not None:
            out[(line_id, batch, reason, line)] += 1
    return out


def exact_string_field(lines, name: str) -> Counter:
    out = Counter()
    for line_id, _, line in lines:
        if line is None:
            continue
        try:
            value = json.loads(line, object_pairs_hook=lambda p: ("obj", p), parse_constant=_reject_constant)
        except ValueError:
            continue
        if not (isinstance(value, tuple) and value and value[0] == "obj"):
            continue
        pairs = value[1]
        keys = [k for k, _ in pairs]
        if len(set(keys)) < len(keys):
            continue
        d = dict(pairs)
        if isinstance(d.get(name), str):
            out[(line_id, d[name])] += 1
    return out


GENERATOR_KEYS = ["userID", "location", "sessionId", "action", "url", "logTime", "payment_method", "logDate"]


def batch_quality(lines) -> Counter:
    per = {}
    texts = {}
    lowered = {k.lower() for k in GENERATOR_KEYS}
    for _, batch, line in lines:
        row = per.setdefault(batch, [0, 0, 0, 0])
        texts.setdefault(batch, set()).add(line)
        row[0] += 1
        reason, pairs = classify(line)
        if reason is not None:
            row[1] += 1
            continue
        keys = [k for k, _ in pairs]
        if any(k.lower() in lowered and k not in GENERATOR_KEYS for k in keys):
            row[2] += 1
        f = {k.lower(): v for k, v in pairs}
        if any(f.get(c) is None for c in lowered):
            row[3] += 1
    return Counter(
        (b, r[0], r[1], r[0] - len(texts[b]), r[2], r[3]) for b, r in per.items()
    )
