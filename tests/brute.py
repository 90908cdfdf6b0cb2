"""Brute-force decoders in plain Python, used as independent oracles.

They read the Parquet tables with pyarrow and decode each row with the
standard library, one row at a time, with no Spark involved.
"""

from __future__ import annotations

import csv
import io
import json
import os
import re

import pyarrow.parquet as pq

FEED = ["product_id", "location_id", "selling_channel", "prod_description", "retail_price",
        "onhand_quantity", "create_date", "promotion_eligibility"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x, separators=(",", ":"))


def json_fields(body: str | None, fields=FEED) -> tuple:
    """Top-level fields as text; a number keeps its literal."""
    if body is None:
        return (None,) * len(fields)
    try:
        d = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        d = None
    if not isinstance(d, dict):
        return (None,) * len(fields)
    return tuple(_text(d.get(f)) for f in fields)


def decode_bytes(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", errors="replace")


def topic_rows(folder: str, topic: str = "retail_feed_json", with_key: bool = True) -> list[tuple]:
    out = []
    for r in table(folder, "topic_messages"):
        if r["topic"] != topic:
            continue
        fields = json_fields(decode_bytes(r["value"]))
        out.append(((decode_bytes(r["key"]),) if with_key else ()) + fields)
    return out


def landed_rows(folder: str, with_key: bool = True) -> list[tuple]:
    out = []
    for r in table(folder, "landed_lines"):
        line = r["line"]
        if line == "":
            continue
        try:
            env = json.loads(line)
        except ValueError:
            env = None
        if not isinstance(env, dict):
            env = {}
        value = env.get("value")
        if value is not None and not isinstance(value, str):
            value = json.dumps(value)
        out.append(((_text(env.get("key")),) if with_key else ()) + json_fields(value))
    return out


def csv_fields(line: str, n: int = 8) -> tuple:
    text = line[:-1] if line.endswith("\r") else line
    rec = next(csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True))
    rec = [None if f == "" else f for f in rec]
    return tuple((rec + [None] * n)[:n])


def people(folder: str) -> list[tuple]:
    out = []
    for r in table(folder, "people_lines"):
        if r["line_no"] == 1 or r["line"] == "":
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        rec = next(csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True))
        if len(rec) != 4:
            continue
        age = rec[3]
        if age != "" and not re.fullmatch(r"[+-]?[0-9]+", age):
            continue
        if age != "" and not -2**31 <= int(age) < 2**31:
            continue
        out.append(tuple(None if f == "" else f for f in rec[:3]) + ((int(age) if age != "" else None),))
    return out


NUMBER = re.compile(r"[ \t\n\x0b\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
CHANNELS = ("Online Only", "Store Only", "Cross Over")


def number(text: str | None) -> float | None:
    found = NUMBER.fullmatch(text or "")
    return float(found[1]) if found else None


def reason(row: tuple) -> str | None:
    """The first rule that a feed row fails."""
    if row[2] not in CHANNELS:
        return "selling_channel"
    if not (price := number(row[4])) or price in (float("inf"), float("-inf")):
        return "retail_price"
    return None if re.fullmatch("[0-9]{8}", row[0] or "", re.ASCII) else "product_id"


def feed_rows(folder: str) -> list[tuple]:
    return [tuple(r[c] for c in FEED) for r in table(folder, "feed_rows")]


def rank(row: tuple) -> list:
    """Orders a key's rows by create date, then by the other columns; NULL is lowest."""
    return [(v is not None, (v or "").encode()) for v in (row[6], *row[2:6], row[7])]
