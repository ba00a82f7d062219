"""Plain-Python statement of the snapshot rules, used to check the Spark operators.

It works one snapshot at a time with ``json`` and ``datetime``, the
opposite of the Spark design, so the two can be compared row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import re

RANKS = {"Unknown": 0, "Minor": 1, "Moderate": 2, "Severe": 3, "Extreme": 4}
_EDGE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "\x1c\x1d\x1e\x1f"


def strip(s: str) -> str:
    return s.strip(_EDGE)


def strict_load(payload):
    """(ok, value): exactly one strict JSON value, no NaN or Infinity."""
    if payload is None or payload == "":
        return False, None

    def bad_constant(name):
        raise ValueError(name)

    try:
        return True, json.loads(payload, parse_constant=bad_constant)
    except (ValueError, RecursionError):
        return False, None


def stamp(name: str):
    stem = name.rsplit(".", 1)[0] if "." in name else name
    if stem.startswith("alerts_"):
        stem = stem[len("alerts_"):]
    if len(stem) != 16 or stem[8] != "T" or stem[15] != "Z":
        return None
    digits = stem[:8] + stem[9:15]
    if not (digits.isascii() and digits.isdigit()):
        return None
    try:
        return dt.datetime.strptime(stem, "%Y%m%dT%H%M%SZ")
    except ValueError:
        return None


def falsy(v, present: bool) -> bool:
    if not present or v is None:
        return True
    if isinstance(v, bool):
        return v is False
    if isinstance(v, (int, float)):
        return v == 0
    if isinstance(v, (str, list, dict)):
        return len(v) == 0
    return False


def text(v):
    if isinstance(v, str) and strip(v):
        return strip(v)
    return None


_SHAPE = re.compile(r"\d{4}(-\d{2}-\d{2}|\d{4})[T ]\d{2}(:?\d{2}(:?\d{2}([.,]\d{1,6})?)?)?(Z|[+-]\d{2}(:?\d{2})?)",
                    re.ASCII)


def instant(v):
    """(ok, utc naive datetime or None)."""
    if v is None:
        return True, None
    if not isinstance(v, str) or not _SHAPE.fullmatch(v):
        return False, None
    try:
        parsed = dt.datetime.fromisoformat(v)
    except ValueError:
        return False, None
    if parsed.tzinfo is None:
        return False, None
    return True, parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def county(code: str):
    if code.isascii() and code.isdigit():
        if len(code) == 6 and code.startswith("0"):
            return code[1:]
        if len(code) == 5:
            return code
    return None


def assess(name: str, payload: str):
    """(first_error, error_feature, rows) for one snapshot copy."""
    ok, doc = strict_load(payload)
    if not ok:
        return "not_json", None, []
    retrieved = stamp(name)
    if retrieved is None:
        return "bad_stamp", None, []
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        return "no_features_list", None, []
    rows = []
    for i, f in enumerate(doc["features"]):
        if not isinstance(f, dict):
            return "feature_not_object", i, []
        props = f.get("properties")
        if not isinstance(props, dict):
            return "properties_not_object", i, []
        cand = f.get("id") if not falsy(f.get("id"), "id" in f) else props.get("id")
        alert_id = text(cand)
        if alert_id is None:
            return "bad_alert_id", i, []
        event = text(props.get("event"))
        if event is None:
            return "bad_event", i, []
        cats = {}
        for key in ("severity", "certainty", "urgency"):
            cats[key] = text(props[key]) if key in props else "Unknown"
            if cats[key] is None:
                return f"bad_{key}", i, []
        area = text(props.get("areaDesc"))
        if area is None:
            return "bad_area_description", i, []
        geocode = props.get("geocode")
        same = geocode.get("SAME") if isinstance(geocode, dict) else None
        present = isinstance(geocode, dict) and "SAME" in geocode
        codes = [] if falsy(same, present) else same
        if not isinstance(codes, list):
            return "same_not_list", i, []
        for code in codes:
            if not isinstance(code, str):
                return "same_not_string", i, []
            c = county(code)
            if c is None:
                return "bad_county_code", i, []
            ok_e, eff = instant(props.get("effective"))
            if not ok_e:
                return "bad_effective", i, []
            ok_x, exp = instant(props.get("expires"))
            if not ok_x:
                return "bad_expires", i, []
            rows.append((alert_id, c, event, cats["severity"], RANKS.get(cats["severity"], 0),
                         cats["certainty"], cats["urgency"], area, eff, exp, retrieved, alert_id))
    return None, None, rows


def first_landed(snapshots):
    """{file_name: payload} choosing the earliest landed copy, then the smallest payload."""
    best = {}
    for name, landed, payload in snapshots:
        key = (landed, payload)
        if name not in best or key < best[name]:
            best[name] = key
    return {n: k[1] for n, k in best.items()}


def normalize(snapshots):
    """(report rows, alert rows) over (file_name, landed_at, payload) triples."""
    report, rows = [], []
    for name, payload in first_landed(snapshots).items():
        err, idx, out = assess(name, payload)
        report.append((name, "valid" if err is None else "rejected", err, idx, len(out)))
        rows.extend(out)
    return report, rows
