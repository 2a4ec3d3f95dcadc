"""Straightforward pandas versions of the queries, for comparison in tests.

Written from the query definitions, row by row where that is clearer,
without sharing code with the library (the fold is re-derived here from
``unicodedata``).
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
import unicodedata

import numpy as np
import pandas as pd

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def fold(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return unicodedata.normalize("NFKD", x).encode("ascii", "ignore").decode("ascii").lower().strip(WS)


def leading_date(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", x)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def lines(raw: pd.DataFrame, negatives: str = "abs") -> pd.DataFrame:
    df = raw.drop_duplicates(["source_file", "line_no"]).copy()
    for c in ("unit_price", "unit_cost", "units"):
        df[c] = df[c].astype("Int64")
    df["raw_unit_price"] = df["unit_price"]
    df["raw_units"] = df["units"]
    if negatives == "drop":
        neg = (df["unit_price"].fillna(0) < 0) | (df["units"].fillna(0) < 0)
        df = df[~neg].copy()
    df["product_raw"] = df["product"]
    df["product"] = [fold(v) for v in df["product"]]
    df["date"] = [leading_date(v) for v in df["invoice_date"]]
    df["unit_price"] = df["unit_price"].abs()
    if negatives != "net":
        df["units"] = df["units"].abs()
    df["line_total"] = df["unit_price"] * df["units"]
    df["line_profit"] = (df["unit_price"] - df["unit_cost"]) * df["units"]
    return df


def _sum(s):
    return int(s.dropna().sum())


def iso(d):
    y, w, _ = d.isocalendar()
    return y, w


def growth(values, signed=False):
    out, prev = [], None
    for cur in values:
        if prev is None:
            g = 0.0
        elif prev == 0:
            g = 0.0 if cur == 0 else (math.copysign(math.inf, cur) if signed else math.inf)
        else:
            g = float(np.round(100.0 * (cur - prev) / prev, 2))
        out.append(g)
        prev = cur
    return out


def _groups(df, keys):
    return df.groupby(keys, dropna=False, sort=False)


def product_stats(df):
    rows = []
    for p, g in _groups(df, "product"):
        p = None if (isinstance(p, float) and math.isnan(p)) else p
        n = len(g)
        price_sum, cost_sum = _sum(g["unit_price"]), _sum(g["unit_cost"])
        rows.append(
            dict(
                product=p,
                lines=n,
                units=_sum(g["units"]),
                revenue=_sum(g["line_total"]),
                profit=_sum(g["line_profit"]),
                cost_total=_sum(g["unit_cost"] * g["units"]),
                avg_price=price_sum / n,
                avg_cost=cost_sum / n,
            )
        )
    return pd.DataFrame(rows)


def trunc_margin(top, base, div):
    if div is None or div == 0 or (isinstance(div, float) and math.isnan(div)):
        return None
    return int(((top - base) / div) * 100)


def margin_by_product(df):
    s = product_stats(df)
    return pd.DataFrame(
        {"product": s["product"], "margin_pct": [trunc_margin(a, b, a) for a, b in zip(s.avg_price, s.avg_cost)]}
    )


def _rank(s, col, nulls_last=True):
    s = s.copy()
    s["_null"] = s["product"].isna()
    s["_p"] = s["product"].fillna("")
    s = s.sort_values([col, "_null", "_p"], ascending=[False, True, True], kind="mergesort")
    s["rank"] = range(1, len(s) + 1)
    return s.drop(columns=["_null", "_p"])


def units_by_product(df):
    return _rank(product_stats(df)[["product", "units"]], "units")


def profit_by_product(df):
    return _rank(product_stats(df)[["product", "profit"]], "profit")


def weekly_sales_growth(df):
    d = df[df["date"].notna()].copy()
    d["iso_week"] = [iso(x)[1] for x in d["date"]]
    w = d.groupby("iso_week")["line_total"].apply(_sum).reset_index(name="revenue").sort_values("iso_week")
    w["growth_pct"] = growth(list(w["revenue"]))
    return w


def weekly_by_year(df, value="line_total", signed=False):
    d = df[df["date"].notna()].copy()
    d["iso_year"] = [iso(x)[0] for x in d["date"]]
    d["iso_week"] = [iso(x)[1] for x in d["date"]]
    w = d.groupby(["iso_year", "iso_week"])[value].apply(_sum).reset_index(name="v").sort_values(["iso_year", "iso_week"])
    w["growth_pct"] = growth(list(w["v"]), signed)
    return w


def sales_by_weekday(df):
    d = df[df["date"].notna()]
    names = [x.strftime("%A") for x in d["date"]]
    c = pd.Series(names).value_counts().reset_index()
    c.columns = ["weekday", "sales_count"]
    c = c.sort_values(["sales_count", "weekday"], ascending=[False, True])
    c["rank"] = range(1, len(c) + 1)
    return c


def _r2(v):
    return None if v is None else float(np.round(v, 2))


def segment_comparison(df, row_totals=False):
    out = []
    upper = ~df["product"].isin(["pantalon", "falda"])
    lower = df["product"].isin(["pantalon", "falda", "vestido"])
    for label, mask in (("upper", upper), ("lower", lower)):
        g = df[mask]
        cost_mean = g["unit_cost"].dropna().mean() if g["unit_cost"].notna().any() else None
        price_mean = g["unit_price"].dropna().mean() if g["unit_price"].notna().any() else None
        units = _sum(g["units"])
        if row_totals:
            tc, ns = float(_sum(g["unit_cost"] * g["units"])), float(_sum(g["line_total"]))
        else:
            tc = None if cost_mean is None else cost_mean * units
            ns = float(_sum(g["unit_price"])) * float(units)
        out.append(dict(segment=label, total_cost=_r2(tc), net_sales=_r2(ns), profit=_r2(float(_sum(g["line_profit"]))),
                        avg_cost=_r2(cost_mean), avg_price=_r2(price_mean)))
    return pd.DataFrame(out)


def invoice_summary(df):
    d = df[df["invoice_id"].notna()]
    rows = []
    for inv, g in d.groupby("invoice_id"):
        rev = ((g["raw_unit_price"] < 0) & (g["raw_units"] < 0)).fillna(False)
        rows.append(dict(invoice_id=inv, lines=len(g), products=g["product"].dropna().nunique(), units=_sum(g["units"]),
                         revenue=_sum(g["line_total"]), reversal_lines=int(rev.sum())))
    return pd.DataFrame(rows)


# ------------------------------------------------------------------ CSV uploads

ENGLISH = ["invoice_id", "product", "invoice_date", "unit_price", "unit_cost", "units"]
SPANISH = ["num_factura", "producto", "fecha_factura", "precio_venta", "precio_coste", "unidades_vendidas"]
NUM = re.compile(r" *[+-]?[0-9]+ *")
DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?")


def _fields(text):
    try:
        rows = list(csv.reader([text], strict=True))
    except csv.Error:
        return None
    return rows[0] if rows else [""]


def csv_outcomes(raw: pd.DataFrame) -> pd.DataFrame:
    """One row per non-blank data line: source_file, line_no, reason (None when valid) and parsed values."""
    df = raw.drop_duplicates(["source_file", "line_no"])
    headers = {}
    for r in df[df.line_no == 1].itertuples():
        t = r.line[:-1] if r.line.endswith("\r") else r.line
        t = t[1:] if t.startswith("\ufeff") else t
        names = [dict(zip(SPANISH, ENGLISH)).get(n, n) for n in next(csv.reader([t]))]
        headers[r.source_file] = names
    out = []
    for r in df[df.line_no > 1].itertuples():
        t = r.line[:-1] if r.line.endswith("\r") else r.line
        if t == "" or r.source_file not in headers:
            continue
        f = _fields(t)
        rec = dict(source_file=r.source_file, line_no=r.line_no, line=r.line, reason=None)
        if f is None or len(f) != 6:
            rec["reason"] = "field_count"
        else:
            vals = dict(zip(headers[r.source_file], [v if v != "" else None for v in f]))
            if any(vals[c] is not None and not NUM.fullmatch(vals[c]) for c in ("unit_price", "unit_cost", "units")):
                rec["reason"] = "bad_number"
            else:
                d = vals["invoice_date"]
                ok = True
                if d is not None:
                    m = DATE.fullmatch(d)
                    ok = bool(m)
                    if ok:
                        try:
                            dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
                        except ValueError:
                            ok = False
                if not ok:
                    rec["reason"] = "bad_date"
            if rec["reason"] is None:
                rec.update({c: vals[c] for c in ("invoice_id", "product", "invoice_date")})
                rec.update({c: None if vals[c] is None else int(vals[c].strip()) for c in ("unit_price", "unit_cost", "units")})
        out.append(rec)
    return pd.DataFrame(out)


def upload_report(raw: pd.DataFrame) -> pd.DataFrame:
    outcomes = csv_outcomes(raw)
    rows = []
    for f, g in raw.groupby("source_file"):
        uploads = int((g.line_no == 1).sum())
        first = g[g.line_no == 1]["line"]
        rec = dict(source_file=f, uploads=uploads, vocabulary=None, standard_order=None, bom=None)
        if len(first):
            line = first.iloc[0]
            t = line[:-1] if line.endswith("\r") else line
            t = t[1:] if t.startswith("\ufeff") else t
            names = next(csv.reader([t]))
            rec["vocabulary"] = "english" if sorted(names) == sorted(ENGLISH) else "spanish"
            rec["standard_order"] = names in (ENGLISH, SPANISH)
            rec["bom"] = line.startswith("\ufeff")
        o = outcomes[outcomes.source_file == f] if len(outcomes) else outcomes
        rec["data_lines"] = len(o)
        rec["valid_lines"] = int(o["reason"].isna().sum()) if len(o) else 0
        rec["quarantined_lines"] = rec["data_lines"] - rec["valid_lines"]
        rows.append(rec)
    return pd.DataFrame(rows)
