"""Run-by-run reference simulations in plain Python, for small inputs.

They follow the build schedule literally: at each run, compute the loaded
source, then apply one transition. The library computes the same results with
set-based Spark plans; the tests compare the two.
"""

from __future__ import annotations

import hashlib

NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def sort_key_nulls_first(values):
    out = []
    for v in values:
        out.append((0,) if v is None else (1, v))
    return tuple(out)


def pick(rows, desc_col, rest):
    """Row with the greatest ``desc_col`` (NULL lowest), ties to the smallest
    ``rest`` columns in order, NULL first."""
    best = None
    for r in rows:
        k = (r[desc_col] is not None, r[desc_col])
        if best is None:
            best = r
            continue
        bk = (best[desc_col] is not None, best[desc_col])
        if k[0] != bk[0]:
            if k[0]:
                best = r
            continue
        if k[0] and k[1] != bk[1]:
            if k[1] > bk[1]:
                best = r
            continue
        if sort_key_nulls_first([r[c] for c in rest]) < sort_key_nulls_first([best[c] for c in rest]):
            best = r
    return best


def load_seq_of(files, runs):
    """path -> seq of the first run at or after the file's arrival."""
    out = {}
    for f in files:
        for r in runs:
            if r["run_ts"] >= f["modification_time"]:
                out[f["path"]] = r["seq"]
                break
    return out


def snapshot_check(rows, files, runs, keys, watched, extra, tiebreak):
    """Check-strategy snapshot over a growing source; returns version dicts."""
    seq_of = load_seq_of(files, runs)
    versions, open_ = [], {}
    for run in runs:
        loaded = [r for r in rows if seq_of.get(r["source_file"], 10**9) <= run["seq"]
                  and all(r[k] is not None for k in keys)]
        groups = {}
        for r in loaded:
            groups.setdefault(tuple(r[k] for k in keys), []).append(r)
        source = {k: pick(g, "updated_at", tiebreak) for k, g in groups.items()}
        T = run["run_ts"]
        for k, s in source.items():
            o = open_.get(k)
            if o is not None and all(o[c] == s[c] for c in watched):
                continue
            if o is not None:
                o["valid_to"] = T
            v = {**{kk: s[kk] for kk in keys}, **{c: s[c] for c in watched + extra}, "valid_from": T, "valid_to": None}
            versions.append(v)
            open_[k] = v
        for k in list(open_):
            if k not in source:
                open_.pop(k)["valid_to"] = T
    return versions


def snapshot_employees(staff, files, runs):
    seq_of = load_seq_of(files, runs)
    mod = {f["path"]: f["modification_time"] for f in files}
    staff_files = {r["source_file"] for r in staff}
    rest = ["first_name", "last_name", "level", "state", "age", "hire_date", "job_title", "status"]
    versions, open_ = [], {}
    for run in runs:
        loaded = [p for p in staff_files if seq_of.get(p, 10**9) <= run["seq"]]
        if not loaded:
            continue
        newest = max(loaded, key=lambda p: (mod[p], p))
        rows = [r for r in staff if r["source_file"] == newest and r["emp_id"] is not None and r["updated_at"] is not None]
        groups = {}
        for r in rows:
            groups.setdefault(r["emp_id"], []).append(r)
        source = {k: pick(g, "updated_at", rest) for k, g in groups.items()}
        for k, s in source.items():
            o = open_.get(k)
            u = s["updated_at"]
            if o is not None and not (u > o["valid_from"]):
                continue
            if o is not None:
                o["valid_to"] = u
            v = {"emp_id": k, **{c: s[c] for c in rest}, "updated_at": u, "valid_from": u, "valid_to": None}
            versions.append(v)
            open_[k] = v
        for k in list(open_):
            if k not in source:
                open_.pop(k)["valid_to"] = run["run_ts"]
    return versions


def _text(v):
    import datetime as dt
    if v is None:
        return NULL_TOKEN
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.") + f"{v.microsecond // 1000:03d}"
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    return str(v)


def key(*values):
    return hashlib.md5("-".join(_text(v) for v in values).encode("utf-8")).hexdigest()


DEDUPE = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "cost_percent"]


def dedupe(rows, columns):
    rest = [c for c in columns if c not in DEDUPE and c != "updated_at"]
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[c] for c in DEDUPE), []).append(r)
    out = []
    for g in groups.values():
        g = sorted(g, key=lambda r: sort_key_nulls_first([r[c] for c in rest]))
        g = sorted(g, key=lambda r: (1, 0) if r["updated_at"] is None else (0, r["updated_at"]))
        out.append(g[0])
    return out


def fact_row(r):
    def dk(d):
        return None if d is None else d.year * 10000 + d.month * 100 + d.day
    return {
        "fct_primary_key": key(r["order_id"], r["order_date"], r["updated_at"]),
        "cust_surr_id": key(r["customer_id"], r["customer_name"]),
        "order_id": r["order_id"],
        "ship_mode": r["ship_mode"],
        "order_date_id": dk(r["order_date"]),
        "ship_date_id": dk(r["ship_date"]),
        "location_surr_id": key(r["country_region"], r["state"], r["city"], r["postal_code"], r["region"]),
        "prod_surr_id": key(r["product_id"], r["category"], r["sub_category"], r["product_name"]),
        "customer_id": r["customer_id"],
        "emp_id": r["emp_id"],
        "sales": r["sales"],
        "quantity": r["quantity"],
        "cost_percent": r["cost_percent"],
        "updated_at": r["updated_at"],
    }


# Tie-break among one order's rows after updated_at and the fact key.
FACT_REST = ["cust_surr_id", "ship_mode", "order_date_id", "ship_date_id", "location_surr_id", "prod_surr_id",
             "customer_id", "emp_id", "sales", "quantity", "cost_percent"]


def one_per_order(cand):
    """Greatest updated_at per order (NULL lowest), ties to the smallest fact key."""
    best = {}
    for c in cand:
        if c["order_id"] is None:
            continue
        b = best.get(c["order_id"])
        ck = ((c["updated_at"] is not None, c["updated_at"]),
              (c["fct_primary_key"], sort_key_nulls_first([c[f] for f in FACT_REST])))
        if b is None:
            best[c["order_id"]] = c
            continue
        bk = ((b["updated_at"] is not None, b["updated_at"]),
              (b["fct_primary_key"], sort_key_nulls_first([b[f] for f in FACT_REST])))
        if ck[0][0] != bk[0][0]:
            if ck[0][0]:
                best[c["order_id"]] = c
        elif ck[0][0] and ck[0][1] != bk[0][1]:
            if ck[0][1] > bk[0][1]:
                best[c["order_id"]] = c
        elif ck[1] < bk[1]:
            best[c["order_id"]] = c
    return list(best.values())


def fact_incremental(staged, columns, files, runs, by_order=False, log=None):
    seq_of = load_seq_of(files, runs)
    key = "order_id" if by_order else "fct_primary_key"
    fact = []
    for i, run in enumerate(runs):
        loaded = [r for r in staged if seq_of.get(r["source_file"], 10**9) <= run["seq"]]
        cand = [fact_row(r) for r in dedupe(loaded, columns)]
        if by_order:
            cand = one_per_order(cand)
        if i == 0 or run["mode"] == "full_refresh" or not fact:
            fact = cand
            if log is not None:
                log.append((run["run_id"], True, None, len(cand), len(cand), 0, len(fact)))
            continue
        marks = [f["updated_at"] for f in fact if f["updated_at"] is not None]
        mark = max(marks) if marks else None
        kept = [c for c in cand if mark is not None and c["updated_at"] is not None and c["updated_at"] >= mark]
        drop = {c[key] for c in kept}
        before = len(fact)
        fact = [f for f in fact if f[key] not in drop]
        replaced = before - len(fact)
        fact = fact + kept
        if log is not None:
            log.append((run["run_id"], False, mark, len(cand), len(kept), replaced, len(fact)))
    return fact


def split_csv_line(line):
    """Fields of one CSV record, or None when the line is malformed.

    A field is either wholly quoted (doubled quotes inside) or holds no quote
    and no comma. Empty fields are None.
    """
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            value = "".join(buf)
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            value = line[i:j]
            i = j
        fields.append(value if value != "" else None)
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def load_drop(lines, paths, width):
    """(rows, quarantine) of landing files from (file_id, line_number, line) rows."""
    rows, bad = [], []
    for file_id, number, text in sorted(lines):
        if file_id not in paths:
            continue
        text = text[:-1] if text.endswith("\r") else text
        if number == 1:
            continue
        if text == "":
            continue
        fields = split_csv_line(text)
        if fields is None or len(fields) != width:
            bad.append((paths[file_id], number))
        else:
            rows.append((paths[file_id], number, fields))
    return rows, bad
