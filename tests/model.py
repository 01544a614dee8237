"""A plain-Python model of the pipeline, row by row, used to cross-check the
Spark plans on the sample tables.  Deliberately naive: dictionaries, loops and
``decimal``; no Spark."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
DMY_DAY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")
LIMIT = Decimal(10) ** 8
QUANTUM = Decimal("0.0001")


def load(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def as_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def rate(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r")
    if not NUMBER.match(t):
        return None
    try:
        d = Decimal(t).quantize(QUANTUM, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(d) >= LIMIT else d


def iso_day(text):
    if text is None or not ISO_DAY.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def dmy_day(text):
    m = DMY_DAY.match(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def get(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def stage_bcra(rows):
    out = []
    for r in rows:
        v = parse(r["raw_payload"])
        res = get(v, "results")
        first = res[0] if isinstance(res, list) and res else None
        det = get(first, "detalle")
        if not isinstance(det, list):
            continue
        for pos, e in enumerate(det):
            out.append(dict(
                market=r["market"], raw_id=r["id"], source_file=r["source_file"],
                ingested_at=r["ingested_at"], pos=pos,
                fecha_local=iso_day(as_text(get(e, "fecha"))), valor=rate(as_text(get(e, "valor"))),
            ))
    return out


def stage_dolarapi(rows):
    out = []
    for r in rows:
        v = parse(r["raw_payload"])
        if not isinstance(v, list):
            continue
        for pos, e in enumerate(v):
            out.append(dict(
                market=r["market"], raw_id=r["id"], source_file=r["source_file"],
                ingested_at=r["ingested_at"], pos=pos, casa=as_text(get(e, "casa")),
                venta=rate(as_text(get(e, "venta"))), compra=rate(as_text(get(e, "compra"))),
                instant_text=as_text(get(e, "fechaActualizacion")),
            ))
    return out


def stage_banxico(rows):
    out = []
    for r in rows:
        v = parse(r["raw_payload"])
        series = get(get(v, "bmx"), "series")
        if not isinstance(series, list):
            continue
        for spos, s in enumerate(series):
            datos = get(s, "datos")
            if not isinstance(datos, list):
                continue
            for pos, e in enumerate(datos):
                out.append(dict(
                    market=r["market"], raw_id=r["id"], source_file=r["source_file"],
                    ingested_at=r["ingested_at"], series_pos=spos, pos=pos,
                    id_serie=as_text(get(s, "idSerie")),
                    fecha_local=dmy_day(as_text(get(e, "fecha"))), valor=rate(as_text(get(e, "dato"))),
                ))
    return out


def latest(rows, key, value):
    best = {}
    for r in rows:
        k = key(r)
        order = (r["ingested_at"], r["source_file"], r.get("series_pos", 0), r["pos"])
        if k not in best or order > best[k][0]:
            best[k] = (order, value(r))
    return {k: v for k, (_, v) in best.items()}


def daily_rates(root, as_of, limit=3):
    """{(market, day): (bcra, blue, mxn, bcra_f, blue_f, mxn_f)}"""
    bcra = stage_bcra(load(root, "raw_bcra_tipo_cambio"))
    dolar = stage_dolarapi(load(root, "raw_dolarapi_cotizaciones"))
    banx = stage_banxico(load(root, "raw_banxico_series"))
    b = latest(bcra, lambda r: (r["market"], r["fecha_local"]), lambda r: r["valor"])
    for r in dolar:
        r["fecha_local"] = None
        # The quote's UTC day, from the instant text.
    d_rows = []
    for r in dolar:
        inst = _instant(r["instant_text"])
        r["fecha_local"] = inst.date() if inst else None
        d_rows.append(r)
    d = latest(d_rows, lambda r: (r["market"], r["fecha_local"], r["casa"]), lambda r: r["venta"])
    x = latest([r for r in banx if r["id_serie"] == "SF60653"],
               lambda r: (r["market"], r["fecha_local"]), lambda r: r["valor"])
    starts = {}
    for (m, day) in b:
        if day is not None:
            starts[m] = min(starts.get(m, day), day)
    out = {}
    for m, start in starts.items():
        if start > as_of:
            continue
        days = [start + dt.timedelta(n) for n in range((as_of - start).days + 1)]
        own = {
            "bcra": [b.get((m, day)) for day in days],
            "blue": [d.get((m, day, "blue")) for day in days],
            "mxn": [x.get((m, day)) for day in days],
        }
        filled = {}
        for s, vals in own.items():
            fv, ff = [], []
            last_i = None
            for i, v in enumerate(vals):
                if v is not None:
                    last_i = i
                age = i - last_i if last_i is not None else i
                carried = vals[last_i] if last_i is not None else None
                fv.append(carried if age <= limit else None)
                ff.append(v is None and age <= limit)
            filled[s] = (fv, ff)
        for i, day in enumerate(days):
            out[(m, day)] = (
                filled["bcra"][0][i], filled["blue"][0][i], filled["mxn"][0][i],
                filled["bcra"][1][i], filled["blue"][1][i], filled["mxn"][1][i],
            )
    return out


def _instant(text):
    if text is None:
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}:?\d{2})$", text)
    if not m:
        return None
    base, zone = m.groups()
    if "." in base:
        head, frac = base.split(".")
        base = head + "." + (frac + "000000")[:6]
    t = dt.datetime.fromisoformat(base)
    if zone == "Z":
        off = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = zone[1:3], zone[-2:]
        off = sign * dt.timedelta(hours=int(hh), minutes=int(mm))
    return t - off


def spread(quote, base):
    if quote is None or base is None or base == 0:
        return None
    return ((quote - base) / base * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
