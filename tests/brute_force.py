"""Plain-Python versions of the line rules, used to check the Spark parser row by row."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from shoplens.schema import EVENT_COLUMNS, HEADER_LINE

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC")
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def is_content(line: str) -> bool:
    return line.strip(" ") != "" and line != HEADER_LINE


def fields_of(line: str) -> list[str | None]:
    return [f if f != "" else None for f in next(csv.reader([line]))]


def read_time(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def read_int(text):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def read_price(text):
    if text is None or not DEC_RE.fullmatch(text):
        return None
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


READERS = {"event_time": read_time, "product_id": read_int, "category_id": read_int, "user_id": read_int, "price": read_price}


def parse(line: str, mode: str):
    """The typed nine fields of a content line, or None when ``mode`` drops it."""
    raw = fields_of(line)
    if mode != "permissive" and len(raw) != 9:
        return None
    raw = (raw + [None] * 9)[:9]
    out = {}
    for name, text in zip(EVENT_COLUMNS, raw):
        reader = READERS.get(name)
        value = reader(text) if reader else text
        if mode != "permissive" and text is not None and value is None:
            # The report rule ignores the category id and takes any decimal as a price.
            tolerated = mode == "report" and (name == "category_id" or (name == "price" and DEC_RE.fullmatch(text)))
            if not tolerated:
                return None
        if name == "event_time" and value is None and mode != "permissive":
            return None
        out[name] = value
    return out
