"""A plain-Python reading of delivered CSV lines, used to check the Spark loader line by line."""

from __future__ import annotations

import datetime
import decimal
import re

from contrail.schema import REQUIRED_COLUMNS, STAR_SCHEMA

MALFORMED = object()


def split_line(line: str):
    """RFC 4180 fields of one line (None for an empty unquoted field), or MALFORMED."""
    text = line[:-1] if line.endswith("\r") else line
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return MALFORMED
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if j < n and text[j] != ",":
                return MALFORMED
            fields.append("".join(buf))
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value = text[i:j]
            if '"' in value:
                return MALFORMED
            fields.append(value if value else None)
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def parses(value: str, dtype: str) -> bool:
    if dtype == "bigint":
        return bool(re.fullmatch(r"-?[0-9]+", value)) and -(2 ** 63) <= int(value) < 2 ** 63
    if dtype.startswith("decimal"):
        if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value):
            return False
        return abs(decimal.Decimal(value)) < decimal.Decimal(10) ** 29
    if dtype == "boolean":
        return value in ("true", "false")
    if dtype == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            datetime.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    return True


def check(table: str, line: str):
    """(reason, column) of the first failing check, or (None, None)."""
    schema = STAR_SCHEMA[table]
    fields = split_line(line)
    if fields is MALFORMED or len(fields) != len(schema.fields):
        return "field_count", None
    for f, v in zip(schema.fields, fields):
        if v is not None and not parses(v, f.dataType.simpleString()):
            return "type", f.name
    req = REQUIRED_COLUMNS.get(table)
    if req is not None and fields[schema.fieldNames().index(req)] is None:
        return "required", req
    return None, None


def typed(table: str, line: str) -> tuple:
    out = []
    for f, v in zip(STAR_SCHEMA[table].fields, split_line(line)):
        t = f.dataType.simpleString()
        if v is None:
            out.append(None)
        elif t == "bigint":
            out.append(int(v))
        elif t.startswith("decimal"):
            out.append(float(decimal.Decimal(v)))
        elif t == "boolean":
            out.append(v == "true")
        elif t == "date":
            out.append(datetime.date.fromisoformat(v))
        else:
            out.append(v)
    return tuple(out)


def deliveries(landing_pdf):
    """{(file_name, arrived_at): dict(table, lines=[(line_no, line)], bad=[(line_no, reason, column)])}."""
    out = {}
    for r in landing_pdf.itertuples(index=False):
        d = out.setdefault((r.file_name, r.arrived_at.to_pydatetime()), {"table": r.table_name, "lines": [], "bad": []})
        if r.line_no == 1:
            continue
        d["lines"].append((r.line_no, r.line))
        reason, column = check(r.table_name, r.line)
        if reason:
            d["bad"].append((r.line_no, reason, column))
    return out
