"""Plain-Python statements of the message parsing rules, used as a
brute-force check of the Spark expressions on whole test tables."""

from __future__ import annotations

import datetime as dt
import json
import re

WS = "[ \t\n\x0b\f\r]"
INT_RE = re.compile(rf"^{WS}*([+-]?)(\d+)(\.\d*)?{WS}*$", re.ASCII)
DBL_RE = re.compile(rf"^{WS}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){WS}*$", re.ASCII)
MS_RE = re.compile(rf"^{WS}*([+-]?)(\d+)(\.(\d*))?{WS}*$", re.ASCII)

INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}
MIN_US, MAX_US = -62_135_596_800_000_000, 253_402_300_799_999_999
FIELDS = ["order_id", "user_id", "product_id", "quantity", "price", "total_amount",
          "status", "payment_method", "created_at", "updated_at"]
TYPES = {"order_id": "bigint", "user_id": "int", "product_id": "int", "quantity": "int",
         "price": "double", "total_amount": "double", "status": "text",
         "payment_method": "text", "created_at": "ts", "updated_at": "ts"}


class _Num(str):
    pass


def parse_object(text: str | None) -> dict | None:
    """The JSON object in ``text`` with members as text, or None."""
    if text is None or text.strip() == "":
        return None
    try:
        obj = json.loads(text, parse_float=_Num, parse_int=_Num)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, _Num):
            out[k] = str(v)
        elif isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return out


def parse_int(text, type_name="bigint"):
    if text is None:
        return None
    m = INT_RE.match(text)
    if not m:
        return None
    v = int(m.group(1) + m.group(2))
    lo, hi = INT_RANGE[type_name]
    return v if lo <= v <= hi else None


def parse_double(text):
    if text is None:
        return None
    m = DBL_RE.match(text)
    return float(m.group(1)) if m else None


def parse_epoch_ms(text):
    if text is None:
        return None
    m = MS_RE.match(text)
    if not m:
        return None
    frac = ((m.group(4) or "") + "000")[:3]
    us = int(m.group(2)) * 1000 + int(frac)
    if m.group(1) == "-":
        us = -us
    if not MIN_US <= us <= MAX_US:
        return None
    return us


def typed(fields: dict | None) -> dict:
    fields = fields or {}
    out = {}
    for f in FIELDS:
        t, v = TYPES[f], fields.get(f)
        if t in INT_RANGE:
            out[f] = parse_int(v, t)
        elif t == "double":
            out[f] = parse_double(v)
        elif t == "ts":
            out[f] = parse_epoch_ms(v)
        else:
            out[f] = v
    return out


def dead_reason(key: bytes | None, value: bytes) -> str | None:
    text = value.decode("utf-8", "replace")
    if key is None:
        return "no_key"
    if re.fullmatch(rf"{WS}*", text):
        return "empty"
    obj = parse_object(text)
    if obj is None:
        return "malformed"
    t = typed(obj)
    if t["order_id"] is None:
        return "no_order_id"
    for f in FIELDS[1:]:
        if obj.get(f) is not None and t[f] is None:
            return "bad_cast"
    return None


def epoch_us_to_datetime(us):
    return None if us is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
