"""Plain-Python versions of the loads and reports, written straight from
their definitions, for checking the Spark plans on small tables."""

from __future__ import annotations

import csv
import datetime
import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

EPOCH = datetime.date(1970, 1, 1)
INT32 = (-(2**31), 2**31 - 1)


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def time_key(d: datetime.date) -> int:
    return (d - EPOCH).days * 86400


def ratio(a, b) -> Decimal | None:
    if a is None or b is None or b == 0:
        return None
    return _exact(Decimal(a), Decimal(b))


def _exact(a: Decimal, b: Decimal) -> Decimal:
    from fractions import Fraction

    f = Fraction(a) / Fraction(b)
    sign = -1 if f < 0 else 1
    f = abs(f) * 100
    whole, rest = divmod(f.numerator, f.denominator)
    if 2 * rest >= f.denominator:
        whole += 1
    return Decimal(sign * whole) / Decimal(100)


def _key(v):
    return (v is None, v)


# Sales

def current_sales(tables_dir: str) -> list[dict]:
    best = {}
    order = ["updated_at", "quantity_sold", "sales_revenue", "customer_id", "product_name", "order_date"]
    for r in rows(tables_dir, "sales_transactions"):
        if r["order_id"] is None:
            continue
        k = tuple((v is not None, v) for v in (r[c] for c in order))
        cur = best.get(r["order_id"])
        if cur is None or k > cur[0]:
            best[r["order_id"]] = (k, r)
    cols = ["order_id", "customer_id", "product_name", "quantity_sold", "sales_revenue", "order_date"]
    return [{c: r[c] for c in cols} for _, r in best.values()]


# CSV lines

_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _int(v):
    if v is None:
        return True, None
    if not _INT.match(v):
        return False, None
    n = int(v.strip())
    return (INT32[0] <= n <= INT32[1]), n


def _date(v):
    if v is None:
        return True, None
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
        return False, None
    try:
        return True, datetime.date.fromisoformat(v)
    except ValueError:
        return False, None


def _fields(line: str):
    """Fields of a CSV line, or None when quotes are unbalanced or stray."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            raw = line[i:j]
            if '"' in raw:
                return None
            out.append(None if raw == "" else raw)
            i = j
        if i >= n:
            return out
        i += 1  # skip the comma
        if i == n:
            out.append(None)
            return out


def parse_csv(tables_dir: str, name: str, width: int, judge) -> tuple[list[dict], list[dict]]:
    accepted, rejected = [], []
    for r in rows(tables_dir, name):
        if r["line_no"] == 1 or r["line"] == "":
            continue
        f = _fields(r["line"])
        if f is None or len(f) != width:
            rejected.append({"file_name": r["file_name"], "line_no": r["line_no"], "line": r["line"], "reason": "field_count"})
            continue
        ok, parsed = judge(f, r)
        if not ok:
            rejected.append({"file_name": r["file_name"], "line_no": r["line_no"], "line": r["line"], "reason": "value"})
        else:
            accepted.append({"file_name": r["file_name"], "line_no": r["line_no"], **parsed})
    return accepted, rejected


def _stock_list(f, r):
    ok1, stock = _int(f[2])
    ok2, reorder = _int(f[3])
    snap = datetime.date.fromisoformat(re.search(r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", r["file_name"]).group(1))
    return ok1 and ok2, {"product_code": f[0], "product_name": f[1], "stock_level": stock, "reorder_point": reorder,
                         "supplier_name": f[4], "snapshot_date": snap}


def _inventory(f, r):
    oks, vals = zip(*[_int(f[i]) for i in range(3)])
    ok4, d = _date(f[3])
    return all(oks) and ok4, {"product_id": vals[0], "stock_level": vals[1], "reorder_point": vals[2], "snapshot_date": d}


def _sales_export(f, r):
    okq, q = _int(f[3])
    rev = None
    okr = True
    if f[4] is not None:
        okr = bool(re.match(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$", f[4])) and abs(Decimal(f[4])) < Decimal("100000000")
        rev = Decimal(f[4]).quantize(Decimal("0.01")) if okr else None
    okd, d = _date(f[5])
    return okq and okr and okd, {"order_id": f[0], "customer_id": f[2], "product_name": f[1], "quantity_sold": q,
                                 "sales_revenue": rev, "order_date": d}


def stock_list(tables_dir):
    return parse_csv(tables_dir, "stock_list_lines", 5, _stock_list)


def inventory_counts(tables_dir):
    return parse_csv(tables_dir, "inventory_lines", 4, _inventory)


def sales_export(tables_dir):
    return parse_csv(tables_dir, "sales_export_lines", 6, _sales_export)


# Feedback

def feedback_raw(tables_dir):
    first = {}
    for r in rows(tables_dir, "feedback_raw"):
        k = (r["file_name"], r["line_no"])
        if k not in first or r["received_at"] < first[k]["received_at"]:
            first[k] = r
    return list(first.values())


def parse_feedback(tables_dir):
    valid, rejects = [], []
    for r in feedback_raw(tables_dir):
        try:
            doc = json.loads(r["feedback_json"])
        except (ValueError, TypeError):
            doc = None
        if not isinstance(doc, dict):
            rejects.append((r["file_name"], r["line_no"], "not_object"))
            continue
        rating = doc.get("Rating")
        if isinstance(rating, bool) or isinstance(rating, (float, dict, list)):
            ok_r = False
        elif isinstance(rating, int):
            ok_r = INT32[0] <= rating <= INT32[1]
        elif isinstance(rating, str):
            ok_r = bool(re.match(r"^[+-]?[0-9]+$", rating)) and INT32[0] <= int(rating) <= INT32[1]
            rating = int(rating) if ok_r else None
        else:
            ok_r = True
        if not ok_r:
            rejects.append((r["file_name"], r["line_no"], "rating"))
            continue
        date = doc.get("Feedback_Date")
        ok_d = True
        if date is not None:
            m = re.match(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$", date, re.S) if isinstance(date, str) else None
            ok_d, date = _date(m.group(1)) if m else (False, None)
        if not ok_d:
            rejects.append((r["file_name"], r["line_no"], "date"))
            continue

        def text(v):
            return v if v is None or isinstance(v, str) else json.dumps(v)

        valid.append({"file_name": r["file_name"], "line_no": r["line_no"], "customer_id": text(doc.get("Customer_ID")),
                      "product_name": text(doc.get("Product_ID")), "rating": rating,
                      "review_text": text(doc.get("Review_Text")), "feedback_date": date})
    return valid, rejects


# Warehouse

class Warehouse:
    def __init__(self, tables_dir: str):
        self.sales = current_sales(tables_dir)
        self.stock, _ = stock_list(tables_dir)
        self.feedback, _ = parse_feedback(tables_dir)
        names = sorted({r["product_name"] for r in self.sales}, key=_key)
        self.product_id = {n: i + 1 for i, n in enumerate(names)}
        self.name_of = {i: n for n, i in self.product_id.items()}
        self.fact_sales = [dict(r, product_id=self.product_id[r["product_name"]], time_id=time_key(r["order_date"]))
                           for r in self.sales if r["product_name"] is not None and r["order_date"] is not None]
        self.fact_feedback = [dict(r, product_id=self.product_id[r["product_name"]])
                              for r in self.feedback
                              if r["feedback_date"] is not None and r["product_name"] in self.product_id
                              and r["product_name"] is not None]
        self.fact_inventory = [dict(r, product_id=self.product_id[r["product_name"]], time_id=time_key(r["snapshot_date"]))
                               for r in self.stock if r["product_name"] in self.product_id and r["product_name"] is not None]

    def latest(self):
        if not self.fact_inventory:
            return []
        top = max(r["time_id"] for r in self.fact_inventory)
        return [r for r in self.fact_inventory if r["time_id"] == top]

    def groups(self):
        return Counter((r["product_id"], r["stock_level"], r["reorder_point"]) for r in self.latest())

    def sales_sum(self, pid, col):
        vals = [r[col] for r in self.fact_sales if r["product_id"] == pid and r[col] is not None]
        return sum(vals) if vals else None


def _sum(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def stock_turnover(w: Warehouse, fan_out=True):
    out = []
    qty = defaultdict(list)
    for r in w.fact_sales:
        qty[r["product_id"]].append(r["quantity_sold"])
    for (pid, stock, reorder), m in w.groups().items():
        total = _sum(qty.get(pid, []))
        if total is not None and fan_out:
            total *= m
        out.append((w.name_of[pid], stock, reorder, total, ratio(total, stock)))
    return out


def sales_velocity(w: Warehouse, calendar=False):
    qty, months = defaultdict(list), defaultdict(set)
    for r in w.fact_sales:
        d = EPOCH + datetime.timedelta(days=r["time_id"] // 86400)
        qty[r["product_id"]].append(r["quantity_sold"])
        months[r["product_id"]].add((d.year, d.month) if calendar else d.month)
    out = []
    for (pid, stock, reorder), m in w.groups().items():
        total = _sum(qty.get(pid, []))
        total = total * m if total is not None else None
        n = len(months.get(pid, ()))
        avg = ratio(total, n) if n else None
        cover = ratio(stock * n, total) if (n and stock is not None and total) else None
        out.append((w.name_of[pid], stock, reorder, total, n, avg, cover))
    return out


def stock_trend(w: Warehouse):
    by = defaultdict(list)
    for r in w.fact_inventory:
        by[r["product_id"]].append(r)
    out = []
    for pid, rs in by.items():
        rs.sort(key=lambda r: (-r["time_id"], r["stock_level"] is None, -(r["stock_level"] or 0)))
        levels = [r["stock_level"] for r in rs[:3]] + [None, None, None]
        cur, prev = levels[0], levels[1]
        trend = "Stable"
        if cur is not None and prev is not None:
            trend = "Decreasing" if cur < prev else "Increasing" if cur > prev else "Stable"
        reorder = _sum([]) if all(r["reorder_point"] is None for r in rs) else max(r["reorder_point"] for r in rs if r["reorder_point"] is not None)
        out.append((w.name_of[pid], cur, prev, levels[2], reorder, trend))
    return out


def rating_distribution(w: Warehouse):
    c = Counter(r["rating"] for r in w.fact_feedback if r["rating"] is not None)
    total = sum(c.values())
    return [(k, v, ratio(100 * v, total)) for k, v in c.items()]


def critical_inventory(w: Warehouse, min_sold=100, buffer=Decimal("1.5")):
    out = []
    for (pid, stock, reorder), m in w.groups().items():
        q = w.sales_sum(pid, "quantity_sold")
        rev = w.sales_sum(pid, "sales_revenue")
        q = q * m if q is not None else None
        rev = rev * m if rev is not None else None
        status = "Normal"
        if q is not None and q > min_sold and stock is not None and reorder is not None:
            if stock <= reorder:
                status = "Critical"
            elif stock <= reorder * buffer:
                status = "Warning"
        out.append((w.name_of[pid], stock, reorder, q, rev, status))
    return out
