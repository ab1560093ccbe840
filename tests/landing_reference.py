"""Plain-Python statement of the landing rules, for brute-force comparison
on small inputs (it loops over rows on one machine)."""

from __future__ import annotations

import ast
import csv
import datetime as dt
import json
import re

DAY_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")


def _day_ok(text: str) -> bool:
    if not DAY_RE.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if len(text) > 10 else "%Y-%m-%d")
    except ValueError:
        return False
    return True


def json_reason(line: str) -> str | None:
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    day = obj.get("day")
    if day is not None and not (isinstance(day, str) and _day_ok(day)):
        return "bad_day"
    uid = obj.get("user_id")
    if uid is not None and not (isinstance(uid, int) and not isinstance(uid, bool) and -(2**63) <= uid < 2**63):
        return "bad_user_id"
    ev = obj.get("event_data")
    if ev is not None and not isinstance(ev, dict):
        return "bad_event_data"
    return None


def csv_reason(fields: list[str], header: list[str]) -> str | None:
    if len(fields) != 4:
        return "bad_field_count"
    row = dict(zip(header, fields))
    day = row.get("pay_date") or ""
    if day != "" and not _day_ok(day):
        return "bad_day"
    uid = row.get("user_id") or ""
    if uid != "" and not re.fullmatch(r"-?[0-9]+", uid):
        return "bad_user_id"
    total = (row.get("total") or "").strip()
    if total not in ("", "NA") and not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", total):
        return "bad_total"
    return None


def validation_failures(rows) -> set[tuple]:
    """rows: iterable of (batch_id, source_file, line_no, line)."""
    files: dict[tuple, list] = {}
    for b, f, n, line in rows:
        files.setdefault((b, f), []).append((n, line))
    out = set()
    for (b, f), lines in files.items():
        lines.sort()
        if f in ("prints.json", "taps.json"):
            for n, line in lines:
                if line.strip() == "":
                    continue
                r = json_reason(line)
                if r:
                    out.add((b, f, n, r, line))
        elif f == "pays.csv":
            header_line = dict(lines).get(1)
            header = next(csv.reader([header_line])) if header_line is not None else []
            for n, line in lines:
                if n == 1 or line.strip() == "" or line == header_line:
                    continue
                fields = next(csv.reader([line], quotechar='"', doublequote=True))
                r = csv_reason(fields, header)
                if r:
                    out.add((b, f, n, r, line))
    return out


def mended_json(line: str) -> str:
    """The line with its faults of form mended, if it is a JSON object."""
    try:
        obj = json.loads(line)
    except ValueError:
        return line
    if not isinstance(obj, dict):
        return line
    day, user, event = obj.get("day"), obj.get("user_id"), obj.get("event_data")
    if isinstance(day, str) and re.match(r"[0-9]{4}/[0-9]{2}/[0-9]{2}(?![0-9])", day):
        obj["day"] = day.replace("/", "-", 2)
    if isinstance(user, str) and re.fullmatch(r"-?[0-9]+", user):
        obj["user_id"] = int(user)
    if isinstance(event, str):
        try:
            obj["event_data"] = ast.literal_eval(event.strip())
        except (ValueError, SyntaxError):
            pass
    return json.dumps(obj)


def mended_csv(fields: list[str], header: list[str]) -> list[str]:
    """The fields with their faults of form mended."""
    def mend(name: str, value: str) -> str:
        if name == "pay_date" and re.match(r"[0-9]{4}/[0-9]{2}/[0-9]{2}(?![0-9])", value):
            return value.replace("/", "-", 2)
        if name == "total" and re.fullmatch(r"\s*-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\s*", value):
            return value.replace(",", "")
        return value

    return [mend(n, v) for n, v in zip(header, fields)] + fields[len(header):]


def repairable(rows) -> set[tuple]:
    """Keys of the bad lines that pass once they are mended."""
    headers = {(b, f): line for b, f, n, line in rows if n == 1}
    found = set()
    for b, f, n, _, line in validation_failures(rows):
        if f == "pays.csv":
            header = next(csv.reader([headers[b, f]]))
            good = csv_reason(mended_csv(next(csv.reader([line])), header), header) is None
        else:
            good = json_reason(mended_json(line)) is None
        if good:
            found.add((b, f, n))
    return found


def fates(rows, arrivals: dict[int, dt.datetime], declared: dict[int, int]) -> dict[tuple, int]:
    """Number of lines by drop, file and what becomes of them."""
    drops: dict[int, list] = {}
    for b, f, n, line in rows:
        drops.setdefault(b, []).append((f, n, line))
    bad, mended = {r[:3] for r in validation_failures(rows)}, repairable(rows)
    headers = {(b, f): line for b, f, n, line in rows if n == 1}
    known, found = set(), {}
    for b in sorted(drops, key=lambda b: (arrivals[b], b)):
        stems = [f.rsplit(".", 1)[0] for f in {f for f, _, _ in drops[b]} if f.endswith((".json", ".csv"))]
        content = frozenset(drops[b])
        if b not in declared or len(drops[b]) < declared[b]:
            fate = "held"
        elif len(stems) > len(set(stems)):
            fate = "collision"
        else:
            fate = "repeat" if content in known else None
            known.add(content)
        for f, n, line in drops[b]:
            own = fate
            if own is None and f not in ("prints.json", "taps.json", "pays.csv"):
                own = "ignored"
            elif own is None and (line.strip() == "" or f == "pays.csv" and (n == 1 or line == headers.get((b, f)))):
                own = "skipped"
            elif own is None:
                own = "loaded" if (b, f, n) not in bad else "repaired" if (b, f, n) in mended else "quarantined"
            found[b, f, own] = found.get((b, f, own), 0) + 1
    return found
