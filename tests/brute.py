"""Brute-force versions of the queries, written with pandas and plain Python.

Each query's result is stated independently of Spark, straight from what the
query promises, and the tests compare the Spark result with it row for row
(approximate queries against their error bounds).
"""

import bisect
import collections
import csv
import datetime as dt
import io
import itertools
import json
import math
import re

import numpy as np
import pandas as pd


UTC = dt.timezone.utc

def utf16(s): return len(s.encode('utf-16-le')) // 2
def toks(v): return [t for t in re.split('[ \r\n]', v) if utf16(t) >= 2]

TIME_RE = re.compile(r'[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\Z')
MONTHS = ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']
def parse_time(t):
    if not isinstance(t, str) or not TIME_RE.match(t): return None
    try:
        d, mon, rest = t[:2], t[3:6].lower(), t[7:]
        if mon not in MONTHS: return None
        y, hh, mm, ss = int(rest[0:4]), int(rest[5:7]), int(rest[8:10]), int(rest[11:13])
        off = rest[14:]
        sign = 1 if off[0] == '+' else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[3:5])))
        return dt.datetime(y, MONTHS.index(mon)+1, int(d), hh, mm, ss, tzinfo=tz).astimezone(UTC)
    except ValueError:
        return None

def load(sf, t): return pd.read_parquet(f'{sf}/{t}.parquet')

def parse_obj(line):
    try:
        o = json.loads(line)
    except Exception:
        return None
    return o if isinstance(o, dict) else None

def text_of(x):
    if x is None: return None
    if isinstance(x, bool): return 'true' if x else 'false'
    if isinstance(x, (dict, list)): return json.dumps(x, separators=(',', ':'))
    return str(x)

def records(sf, table='log_lines'):
    ll = load(sf, table)
    out = []
    for r in ll.itertuples():
        if r.line.strip() == '': continue
        o = parse_obj(r.line)
        out.append((r.log_id, r.source, r.line_no, r.line, o))
    return out

def ingest(sf, table='log_lines'):
    rows = []
    for log_id, source, line_no, line, o in records(sf, table):
        if o is None: continue
        ts = parse_time(o.get('time'))
        if ts is None: continue
        st = o.get('status')
        status = st if isinstance(st, int) and not isinstance(st, bool) else (int(st) if isinstance(st, str) and re.fullmatch('[0-9]+', st) else None)
        b = o.get('bytes')
        bts = b if isinstance(b, int) and not isinstance(b, bool) else None
        rows.append(dict(log_id=log_id, ts=ts, day=ts.date(), host=text_of(o.get('host')), method=text_of(o.get('method')), path=text_of(o.get('path')), status=status, bytes=bts, referer=text_of(o.get('referer')), agent=text_of(o.get('agent')), user=text_of(o.get('user'))))
    return pd.DataFrame(rows)

def merge_current(sf):
    pp = load(sf, 'price_paid').sort_values('id')
    last = pp.groupby('transaction_id').tail(1)
    cur = last[last.record_status != 'D'].copy()
    cur['last_id'] = cur['id']
    return cur

PC_RE = re.compile(r'[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\Z')
def norm_pc(p):
    if p is None or (isinstance(p, float) and math.isnan(p)): return None
    s = p.strip().upper().replace(' ', '')
    n = s[:-3] + ' ' + s[-3:] if len(s) >= 3 else ' ' + s
    return n if PC_RE.match(n) else None

def project(cells, mapping):
    cells = cells.copy()
    out = {}
    for _, r in cells.sort_values('ts').iterrows():
        for col, (cf, q) in mapping.items():
            if r.cf == cf and r.qualifier == q:
                out.setdefault(r.rowkey, {})[col] = r.value
    rows = [dict(pk=k, **{c: v.get(c) for c in mapping}) for k, v in out.items()]
    return pd.DataFrame(rows, columns=['pk'] + list(mapping))

ENT = {'postcode': ('atts', 'postcode'), 'price': ('values', 'price')}
PCS = {'postcode': ('address', 'county'), 'latitude': ('coords', 'lat'), 'longitude': ('coords', 'long')}

def u8(b):
    return None if b is None else bytes(b).decode('utf-8', 'replace')


def common_length(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b): row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def edits(a, b):
    """Fewest letters inserted, deleted or replaced to get from a to b."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b): row.append(min(last[j] + (x != y), last[j + 1] + 1, row[-1] + 1))
    return row[-1]


def refusals(gateway, full=120, each=6):
    """Requests and refused ones per host and day, one request after the other."""
    found = collections.defaultdict(lambda: [0, 0])
    for h, g in gateway[gateway.host.notna()].groupby('host'):
        credit, last = full, None
        for r in g.sort_values(['ts', 'log_id']).itertuples():
            if last is not None: credit = min(full, credit + int((r.ts - last).total_seconds()))
            last = r.ts
            found[h, r.day][0] += 1
            if credit >= each: credit -= each
            else: found[h, r.day][1] += 1
    return [(h, d, n, x) for (h, d), (n, x) in found.items()]


def retention(shop):
    weeks = collections.defaultdict(set)
    for r in shop[shop.host.notna()].itertuples(): weeks[r.host].add(r.day - dt.timedelta(days=r.day.weekday()))
    newest = max((w for s in weeks.values() for w in s), default=None)
    out = []
    for first in {min(s) for s in weeks.values()}:
        cohort = [s for s in weeks.values() if min(s) == first]
        out += [(first, k, sum(first + dt.timedelta(weeks=k) in s for s in cohort)) for k in range((newest - first).days // 7 + 1)]
    return out


def attribution(shop):
    """Purchases per day and referring site, walking through each host's records."""
    found = collections.Counter()
    for h, g in shop[shop.host.notna()].groupby('host'):
        last, step, referral = None, 0, None
        for r in g.sort_values(['ts', 'log_id']).itertuples():
            if last is None or (r.ts - last).total_seconds() > 1800: step = 0
            last = r.ts
            m = re.match(r'https?://([^/?#]*)', r.referer, re.I) if isinstance(r.referer, str) else None
            site = re.sub(r':[0-9]*\Z', '', m[1].split('@')[-1]).lower() if m else ''
            if site and site != 'shop.example.test': referral = (r.ts, site)
            page = (r.path if isinstance(r.path, str) else '').split('?')[0]
            if step < 3 and (page + '/').startswith(('/product/', '/cart/', '/checkout/')[step]):
                step += 1
                if step == 3: found[r.day, referral[1] if referral and r.ts - referral[0] <= dt.timedelta(days=30) else None] += 1
    return [(d, s, n) for (d, s), n in found.items()]


def nearest(rows, k):
    """The k nearest others of every (id, latitude, longitude)."""
    ids = [r[0] for r in rows]
    lat, lon = np.radians(np.array([r[1:] for r in rows], dtype=float).reshape(-1, 2)).T
    out = []
    for i, a in enumerate(ids):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        metres = np.floor(2 * 6371000 * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(int)
        near = sorted((int(m), b) for m, b in zip(metres, ids) if b != a)[:k]
        out += [(a, n + 1, b, m) for n, (m, b) in enumerate(near)]
    return out


class Case:
    def __init__(self, name, expected, cols, approx=None):
        self.name, self.expected, self.cols, self.approx = name, expected, cols, approx


def cases(sf):
    """All brute-force cases over the tables in folder ``sf``, by query name."""
    found = {}

    def check(name, expected, cols=None, approx=None):
        found[name] = Case(name, expected, cols, approx)

    tl = load(sf, 'text_lines')
    # --- text
    wc = collections.Counter(t for v in tl.value for t in toks(v))
    check('word_frequency', list(wc.items()), ['word', 'count'])
    check('text_tokens', [(r.line_id, i + 1, t) for r in tl.itertuples() for i, t in enumerate(toks(r.value))], ['line_id', 'pos', 'token'])
    pf = collections.Counter((r.path, t) for r in tl.itertuples() for t in toks(r.value))
    check('word_frequency_per_file', [(p, w, c) for (p, w), c in pf.items()], ['path', 'word', 'count'])
    byfile = collections.defaultdict(list)
    for (p, w), c in pf.items(): byfile[p].append((w, c))
    top = []
    for p, lst in byfile.items():
        lst.sort(key=lambda x: (-x[1], x[0].encode('utf-8')))
        top += [(p, i + 1, w, c) for i, (w, c) in enumerate(lst[:10])]
    check('top_words_per_file', top, ['path', 'rank', 'word', 'count'])
    df_ = collections.Counter(w for (p, w) in pf)
    check('word_document_frequency', list(df_.items()), ['word', 'files'])
    N = tl.path.nunique(); tot = collections.Counter()
    for (p, w), c in pf.items(): tot[p] += c
    check('tf_idf', [(p, w, c / tot[p], c / tot[p] * math.log(N / df_[w])) for (p, w), c in pf.items()], ['path', 'word', 'tf', 'tfidf'])
    bg = collections.Counter()
    for v in tl.value:
        t = toks(v); bg.update(zip(t, t[1:]))
    check('bigram_frequency', [(a, b, c) for (a, b), c in bg.items()], ['first', 'second', 'count'])
    rl = collections.defaultdict(list)
    for r in tl.itertuples():
        s = r.value[:-1] if r.value.endswith('\r') else r.value
        if s.strip() == '': continue
        rl[s].append(r.path)
    check('repeated_lines', [(s, len(p), len(set(p))) for s, p in rl.items() if len(p) >= 2], ['line', 'occurrences', 'files'])
    T = sum(wc.values()); nd = len(wc)
    check('approx_distinct_words', None, ['distinct_words'], approx=lambda g: (abs(g[0][0] - nd) <= 0.05 * nd, f"{g[0][0]} vs {nd}"))
    def hh(g):
        d = dict(g)
        must = {w for w, c in wc.items() if c >= 0.001 * T}
        ok = must <= set(d) and all(wc[w] >= 0.0005 * T and abs(d[w] - wc[w]) <= 0.0005 * T for w in d)
        return ok, f"reported={len(d)} must={len(must)}"
    check('approx_word_heavy_hitters', None, ['word', 'est_count'], approx=hh)

    # --- logs
    recs = records(sf)
    def scan_row(r):
        log_id, source, line_no, line, o = r
        if o is None: return (log_id, None, None, None, None, None, None, line)
        return (log_id, *[text_of(o.get(f)) for f in ('time', 'host', 'method', 'path', 'status', 'bytes')], None)
    check('json_log_scan', [scan_row(r) for r in recs], ['log_id', 'time', 'host', 'method', 'path', 'status', 'bytes', 'corrupt'])
    stamps = [(r[0], text_of(r[4].get('time')) if r[4] is not None else None) for r in recs]
    check('log_timestamps', [(i, t, parse_time(t)) for i, t in stamps], ['log_id', 'time', 'timestamp'])
    dc = collections.Counter()
    for i, t in stamps:
        ts = parse_time(t)
        dc[(ts.year, ts.month, ts.day) if ts else (None, None, None)] += 1
    check('log_daily_counts', [(*k, c) for k, c in dc.items()], ['year', 'month', 'day', 'log_count'])
    mc = collections.Counter((text_of(r[4].get('method')) if r[4] is not None else None) for r in recs)
    check('log_sql_view', list(mc.items()), ['method', 'requests'])
    q = []
    for log_id, source, line_no, line, o in recs:
        if o is None: q.append((log_id, source, line_no, 'not_json', line))
        elif parse_time(o.get('time')) is None: q.append((log_id, source, line_no, 'bad_time', line))
    check('log_quarantine', q, ['log_id', 'source', 'line_no', 'reason', 'line'])
    ing = ingest(sf)
    check('log_ingest', ing, list(ing.columns))
    ll = load(sf, 'log_lines'); nb = ll[ll.line.str.strip() != '']
    dd = nb.groupby('line').agg(log_id=('log_id', 'min'), copies=('log_id', 'size')).reset_index()
    check('log_dedup', dd, ['log_id', 'line', 'copies'])
    ing['hour'] = ing.ts.map(lambda t: t.replace(minute=0, second=0, microsecond=0))
    sh = collections.Counter(zip(ing.hour, ing.status.map(lambda s: None if pd.isna(s) else int(s))))
    check('log_status_hourly', [(h, s, c) for (h, s), c in sh.items()], ['hour', 'status', 'requests'])
    er = []
    for d, g in ing.groupby('day'):
        e = int(((g.status >= 500) & (g.status <= 599)).sum()); er.append((d, len(g), e, e / len(g)))
    check('log_error_rate_daily', er, ['day', 'requests', 'errors', 'error_rate'])
    tp = []
    for d, g in ing[ing.path.notna()].groupby('day'):
        c = collections.Counter(g.path); l = sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))
        tp += [(d, i + 1, p, n) for i, (p, n) in enumerate(l[:10])]
    check('log_top_paths_daily', tp, ['day', 'rank', 'path', 'requests'])
    bh = collections.defaultdict(lambda: [0, 0])
    for h, b in zip(ing.host, ing.bytes):
        k = None if h is None or (isinstance(h, float)) else h
        bh[k][0] += 1; bh[k][1] += 0 if pd.isna(b) else int(b)
    check('log_bytes_per_host', [(h, a, b) for h, (a, b) in bh.items()], ['host', 'requests', 'total_bytes'])
    dh = [(d, g.host.dropna().nunique()) for d, g in ing.groupby('day')]
    check('log_distinct_hosts_daily', dh, ['day', 'hosts'])
    dhm = dict(dh)
    check('approx_distinct_hosts_daily', None, ['day', 'hosts'], approx=lambda g: (len(g) == len(dhm) and all(abs(h - dhm[dt.date.fromisoformat(d)]) <= 0.05 * dhm[dt.date.fromisoformat(d)] for d, h in g), f"days={len(g)}"))
    bq = {}
    for d, g in ing[ing.bytes.notna()].groupby('day'):
        bq[d.isoformat()] = sorted(int(x) for x in g.bytes)
    def qok(g):
        bad = 0
        for d, p50, p95 in g:
            v = bq[d]; n = len(v)
            for p, val in ((0.5, p50), (0.95, p95)):
                target = math.ceil(p * n); ranks = [i + 1 for i, x in enumerate(v) if x == val]
                if not ranks or min(abs(r - target) for r in ranks) > 0.01 * n + 1e-9 and not (min(ranks) <= target <= max(ranks)): bad += 1
        return bad == 0 and len(g) == len(bq), f"bad={bad} days={len(g)}/{len(bq)}"
    check('approx_bytes_quantiles', None, ['day', 'p50', 'p95'], approx=qok)
    # sessions
    sess = []; trans = collections.Counter(); slide = collections.Counter()
    for h, g in ing[ing.host.notna()].groupby('host'):
        g = g.sort_values(['ts', 'log_id']); prev = None; cur = None
        for r in g.itertuples():
            if prev is None or (r.ts - prev.ts).total_seconds() > 1800:
                if cur: sess.append(tuple(cur))
                cur = [h, r.ts, r.ts, 0]
            else:
                trans[(prev.path, r.path)] += 1
            cur[2] = r.ts; cur[3] += 1; prev = r
        sess.append(tuple(cur))
        for r in g.itertuples():
            s = int(r.ts.timestamp()) // 60 * 60
            for k in range(5):
                slide[(h, s - 60 * k)] += 1
    peaks, hour = [], dt.timedelta(hours=1)
    starts, ends = sorted(x[1] for x in sess), sorted(x[2] for x in sess)
    def open_at(t): return bisect.bisect_right(starts, t) - bisect.bisect_left(ends, t)
    hours = {x[1].floor('h') + k * hour for x in sess for k in range(int((x[2].floor('h') - x[1].floor('h')) / hour) + 1)}
    for h in hours:
        instants = [h, *starts[bisect.bisect_left(starts, h):bisect.bisect_left(starts, h + hour)]]
        most = max(instants, key=lambda t: (open_at(t), -t.value))
        peaks.append((h, open_at(most), most))
    check('log_concurrent_sessions', peaks, ['hour', 'peak', 'peak_at'])
    tr0 = load(sf, 'topic_records')
    known = tr0[(tr0.topic == 'metrics') & tr0.value.notna() & tr0.key.map(lambda k: k is not None and bytes(k) == b'recordate')]
    known = sorted((r.timestamp, r.partition, r.offset, u8(r.value)) for r in known.itertuples())
    times = [k[0] for k in known]
    current = [(r.log_id, r.ts, bisect.bisect_right(times, r.ts) - 1) for r in ing.itertuples()]
    check('log_metric_as_of', [(i, t, known[k][0] if k >= 0 else None, known[k][3] if k >= 0 else None) for i, t, k in current],
          ['log_id', 'ts', 'metric_time', 'metric'])
    check('log_sessions', sess, ['host', 'session_start', 'session_end', 'requests'])
    check('log_page_transitions', [(a, b, c) for (a, b), c in trans.items()], ['from_path', 'to_path', 'moves'])
    check('log_sliding_host_hits', [(h, dt.datetime.fromtimestamp(s, dt.timezone.utc), c) for (h, s), c in slide.items() if c >= 50], ['host', 'window_start', 'requests'])
    shop = ingest(sf, 'shop_lines')
    check('visitor_retention', retention(shop), ['first_week', 'weeks_later', 'visitors'])
    check('purchase_attribution', attribution(shop), ['day', 'site', 'purchases'])
    check('log_rate_limit', refusals(ingest(sf, 'gateway_lines')), ['host', 'day', 'requests', 'refused'])
    # pagerank
    pre = 'https://shop.example.test'
    edges = set()
    for r in ing.itertuples():
        if isinstance(r.referer, str) and r.referer.startswith(pre) and isinstance(r.path, str):
            a = r.referer[len(pre):].split('?')[0]; b = r.path.split('?')[0]
            if a != b: edges.add((a, b))
    nodes = sorted({x for e in edges for x in e}); Nn = len(nodes); idx = {n: i for i, n in enumerate(nodes)}
    out = collections.Counter(a for a, b in edges)
    rk = np.full(Nn, 1.0 / Nn)
    for _ in range(30):
        new = np.zeros(Nn)
        for a, b in edges: new[idx[b]] += rk[idx[a]] / out[a]
        dang = sum(rk[idx[n]] for n in nodes if out[n] == 0)
        rk = 0.15 / Nn + 0.85 * (new + dang / Nn)
    check('referrer_page_rank', [(n, rk[idx[n]]) for n in nodes], ['page', 'rank'])

    # --- prices
    pp = load(sf, 'price_paid')
    cur = merge_current(sf)
    ccols = ['transaction_id', 'last_id', 'price', 'date_of_transfer', 'postcode', 'property_type', 'paon', 'saon', 'street', 'town_city', 'district']
    check('price_paid_merge', cur, ccols)
    val = []
    for r in pp.itertuples():
        n = norm_pc(r.postcode)
        val.append((r.id, n, 'null_price' if pd.isna(r.price) else ('bad_postcode' if n is None else None)))
    check('price_paid_validation', val, ['id', 'norm_postcode', 'reason'])
    cur['month'] = cur.date_of_transfer.map(lambda t: t.tz_convert('UTC').date().replace(day=1))
    mb = [(d, m, len(g), g.price.mean() if g.price.notna().any() else None) for (d, m), g in cur.groupby(['district', 'month'], dropna=False)]
    check('price_monthly_by_district', mb, ['district', 'month', 'sales', 'avg_price'])
    cp = cur[cur.price.notna()]
    check('price_median_by_district', [(d, len(g), float(np.median(g.price))) for d, g in cp.groupby('district')], ['district', 'sales', 'median_price'])
    qs = {c: sorted(g.price) for c, g in cp.groupby('county')}
    def pq(g):
        bad = 0
        for c, *vals in g:
            v = qs[c]; n = len(v)
            for p, val_ in zip((0.1, 0.5, 0.9), vals):
                t = math.ceil(p * n); rs = [i + 1 for i, x in enumerate(v) if x == val_]
                if not rs or min(abs(r - t) for r in rs) > 0.01 * n: bad += 1
        return bad == 0 and len(g) == len(qs), f"bad={bad}"
    check('approx_price_quantiles', None, ['county', 'p10', 'p50', 'p90'], approx=pq)
    cp = cp.copy(); cp['year'] = cp.date_of_transfer.map(lambda t: t.tz_convert('UTC').year)
    ya = {(d, y): g.price.mean() for (d, y), g in cp.groupby(['district', 'year'])}
    check('price_yoy_change', [(d, y, a, (100 * (a / ya[(d, y - 1)] - 1)) if (d, y - 1) in ya else None) for (d, y), a in ya.items()], ['district', 'year', 'avg_price', 'pct_change'])
    ts_ = cur[cur.price.notna() & cur.street.notna()].copy(); ts_['st'] = ts_.street.str.strip().str.upper()
    grp = [(t, s, len(g), g.price.mean()) for (t, s), g in ts_.groupby(['town_city', 'st'])]
    top5 = []
    for t in set(x[0] for x in grp):
        l = sorted([x for x in grp if x[0] == t and x[2] >= 5], key=lambda x: (-x[3], x[1].encode()))
        top5 += [(t, i + 1, s, n, a) for i, (_, s, n, a) in enumerate(l[:5])]
    check('top_streets_by_price', top5, ['town_city', 'rank', 'street', 'sales', 'avg_price'])
    rs = cur.copy(); rs['pc'] = rs.postcode.map(norm_pc); rs = rs[rs.pc.notna()]
    rs['st'] = rs.street.map(lambda s: s.strip().upper() if isinstance(s, str) else None)
    rsl = []
    for k, g in rs.groupby(['pc', 'paon', 'saon', 'st'], dropna=False):
        if len(g) < 2: continue
        g = g.sort_values(['date_of_transfer', 'last_id'])
        rsl.append((*[None if (isinstance(x, float) and math.isnan(x)) else x for x in k], len(g), g.date_of_transfer.min(), g.date_of_transfer.max(), g.price.iloc[0], g.price.iloc[-1]))
    check('repeat_sales', rsl, ['postcode', 'paon', 'saon', 'street', 'sales', 'first_date', 'last_date', 'first_price', 'last_price'])
    cpm = cur[cur.price.notna()]
    mm = collections.defaultdict(list)
    for r in cpm.itertuples(): mm[(r.district, r.month)].append(r.price)
    def addm(m, k):
        y, mo = m.year, m.month - k
        while mo <= 0: mo += 12; y -= 1
        return dt.date(y, mo, 1)
    roll = []
    for (d, m) in mm:
        vals = sum((mm.get((d, addm(m, k)), []) for k in range(3)), [])
        roll.append((d, m, len(vals), sum(vals) / len(vals)))
    check('price_rolling_avg', roll, ['district', 'month', 'sales_3m', 'avg_3m'])
    sb = pp.copy(); sb['pc'] = sb.postcode.map(norm_pc); sb = sb[sb.pc.notna()]; sb['outward'] = sb.pc.str.split(' ').str[0]
    check('street_average_price_by_district', [(o, None if (isinstance(s, float) and math.isnan(s)) else s, len(g), g.price.mean() if g.price.notna().any() else None) for (o, s), g in sb.groupby(['outward', 'street'], dropna=False)], ['outward', 'street', 'sales', 'avg_price'])
    cm2 = pp[pp.postcode.map(lambda p: isinstance(p, str) and p.startswith('CM2'))]
    check('jdbc_prefix_scan', cm2, ['id', 'transaction_id', 'price', 'date_of_transfer', 'postcode', 'street', 'record_status'])
    check('street_average_price', [(None if (isinstance(s, float) and math.isnan(s)) else s, g.price.mean() if g.price.notna().any() else None) for s, g in cm2.groupby('street', dropna=False)], ['street', 'avg_price'])
    def trim(s): return s.strip(' ') if isinstance(s, str) else None
    check('csv_with_header', [(r.id, trim(r.postcode), trim(r.street), None if pd.isna(r.price) else int(r.price)) for r in pp.itertuples()], ['id', 'postcode', 'street', 'price'])
    # grid
    from decimal import Decimal, InvalidOperation
    pcp = project(load(sf, 'postcode_cells'), PCS)
    loc = {}
    for r in pcp.sort_values('pk').itertuples():
        try:
            la, lo = Decimal(r.latitude), Decimal(r.longitude)
            if not (la.is_finite() and lo.is_finite()): continue
        except (InvalidOperation, TypeError):
            continue
        if r.postcode is not None and r.postcode not in loc: loc[r.postcode] = (la, lo)
    gs = collections.defaultdict(list)
    for r in cur[cur.price.notna()].itertuples():
        n = norm_pc(r.postcode)
        if n in loc:
            la, lo = loc[n]
            gs[(float((la * 10).to_integral_value(rounding='ROUND_FLOOR') / 10), float((lo * 10).to_integral_value(rounding='ROUND_FLOOR') / 10))].append(r.price)
    check('price_grid_summary', [(a, b, len(v), sum(v) / len(v)) for (a, b), v in gs.items()], ['lat_cell', 'lon_cell', 'sales', 'avg_price'])

    # --- cells
    ec = load(sf, 'entry_cells'); pc = load(sf, 'postcode_cells')
    ent = project(ec, ENT); pcp = project(pc, PCS)
    check('wide_column_scan', ent, ['pk', 'postcode', 'price'])
    def degrees(x, most):
        try: return Decimal(x) if abs(Decimal(x)) <= most else None
        except (InvalidOperation, TypeError): return None
    spots = [(r.pk, degrees(r.latitude, 90), degrees(r.longitude, 180)) for r in pcp.itertuples()]
    check('nearest_postcodes', nearest([s for s in spots if None not in s], 10), ['pk', 'rank', 'near_pk', 'metres'])
    check('postcode_catalog_scan', pcp, ['pk', 'postcode', 'latitude', 'longitude'])
    j = ent.dropna(subset=['postcode']).merge(pcp.dropna(subset=['postcode']), on='postcode', suffixes=('_e', '_p'))
    jr = [(r.pk_e, r.postcode, r.price, r.pk_p, r.postcode, r.latitude, r.longitude) for r in j.itertuples()]
    check('wide_column_join', jr, ['e_pk', 'e_postcode', 'price', 'p_pk', 'p_postcode', 'latitude', 'longitude'])
    check('join_preview', sorted(jr, key=lambda x: (x[0].encode(), x[3].encode()))[:10], ['e_pk', 'e_postcode', 'price', 'p_pk', 'p_postcode', 'latitude', 'longitude'])
    check('wide_column_snapshot_as_of', project(ec[ec.ts <= 1735689600000], ENT), ['pk', 'postcode', 'price'])
    cv = ec.drop_duplicates(['rowkey', 'cf', 'qualifier', 'ts']).copy()
    cv['version'] = cv.groupby(['rowkey', 'cf', 'qualifier']).ts.rank(ascending=False).astype(int)
    cv['versions'] = cv.groupby(['rowkey', 'cf', 'qualifier']).ts.transform('size')
    check('cell_versions', cv, ['rowkey', 'cf', 'qualifier', 'ts', 'value', 'version', 'versions'])
    known = set(pcp.postcode.dropna())
    check('entries_without_postcode', ent[ent.postcode.map(lambda p: p is None or p not in known)], ['pk', 'postcode', 'price'])
    ps = []
    for p, g in pd.DataFrame(jr, columns=['e', 'ep', 'price', 'p', 'pp', 'lat', 'lon']).groupby('p'):
        nums = [int(x) for x in g.price if isinstance(x, str) and re.fullmatch('[0-9]+', x)]
        ps.append((p, g.pp.iloc[0], g.lat.iloc[0], g.lon.iloc[0], len(g), sum(nums) / len(nums) if nums else None))
    check('postcode_price_summary', ps, ['p_pk', 'postcode', 'latitude', 'longitude', 'entries', 'avg_price'])
    cells = {}
    for r in pp.sort_values('id').itertuples():
        if r.record_status == 'D':
            cells = {k: v for k, v in cells.items() if k[0] != r.transaction_id}; continue
        for cf, q, v in (('atts', 'postcode', r.postcode), ('values', 'price', None if pd.isna(r.price) else str(int(r.price))), ('atts', 'street', r.street)):
            if v is not None and not (isinstance(v, float) and math.isnan(v)): cells[(r.transaction_id, cf, q)] = v
    check('sales_to_cells', [(*k, v) for k, v in cells.items()], ['rowkey', 'cf', 'qualifier', 'value'])

    # --- topics
    tr = load(sf, 'topic_records')
    trd = tr.drop_duplicates(['topic', 'partition', 'offset'])
    check('topic_batch_read', [(u8(r.key), u8(r.value)) for r in trd[trd.topic.isin(['weblogs', 'stream1'])].itertuples()], ['key', 'value'])
    check('topic_dedup', trd, ['topic', 'partition', 'offset', 'key', 'value', 'timestamp', 'timestampType'])
    comp = []
    for (t, p, k), g in trd[trd.key.notna()].assign(kb=lambda d: d.key.map(bytes)).groupby(['topic', 'partition', 'kb']):
        r = g.sort_values('offset').iloc[-1]
        if r.value is not None: comp.append((t, p, u8(k), u8(r.value), r.offset))
    check('topic_compaction', comp, ['topic', 'partition', 'key', 'value', 'offset'])
    og = [(t, p, g.offset.min(), g.offset.max(), len(g), g.offset.max() - g.offset.min() + 1 - len(g)) for (t, p), g in trd.groupby(['topic', 'partition'])]
    check('topic_offset_gaps', og, ['topic', 'partition', 'min_offset', 'max_offset', 'records', 'missing'])
    tk = []
    for t, g in trd[trd.key.notna()].groupby('topic'):
        c = collections.Counter(u8(k) for k in g.key); l = sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))
        tk += [(t, i + 1, k, n) for i, (k, n) in enumerate(l[:10])]
    check('top_topic_keys', tk, ['topic', 'rank', 'key', 'records'])
    late = []
    for (t, p), g in trd.groupby(['topic', 'partition']):
        mx = None
        for r in g.sort_values('offset').itertuples():
            if mx is not None and (mx - r.timestamp).total_seconds() > 600: late.append((t, p, r.offset, r.timestamp, (mx - r.timestamp).total_seconds()))
            mx = r.timestamp if mx is None else max(mx, r.timestamp)
    check('stream_late_records', late, ['topic', 'partition', 'offset', 'timestamp', 'lateness_seconds'])
    mt = trd[(trd.topic == 'metrics') & trd.key.notna()].copy()
    mt['bs'] = mt.timestamp.map(lambda t: dt.datetime.fromtimestamp(int(t.timestamp()) // 10 * 10, dt.timezone.utc))
    docs = []
    for b, g in mt.groupby('bs'):
        g = g.sort_values(['timestamp', 'partition', 'offset'])
        d = {}
        for r in g.itertuples(): d[u8(r.key)] = u8(r.value)
        docs.append((b, json.dumps(dict(sorted(d.items(), key=lambda x: x[0].encode())), separators=(',', ':'), ensure_ascii=False)))
    check('metric_documents', docs, ['batch_start', 'doc'])
    check('bulk_index_export', [(b, '{"index":{"_index":"metrics"}}', d) for b, d in docs], ['batch_start', 'action', 'doc'])
    ev = []
    for r in trd[trd.topic.isin(['stream1', 'weblogs'])].itertuples():
        if r.value is None: continue
        try: s = bytes(r.value).decode('utf-8')
        except UnicodeDecodeError: continue
        o = parse_obj(s)
        if o is None: continue
        ts = parse_time(o.get('time'))
        if ts is None: continue
        st = o.get('status')
        status = st if isinstance(st, int) and not isinstance(st, bool) else (int(st) if isinstance(st, str) and re.fullmatch('[0-9]+', st) else None)
        ev.append((r.topic, r.partition, r.offset, ts, text_of(o.get('host')), text_of(o.get('path')), status))
    check('topic_log_events', ev, ['topic', 'partition', 'offset', 'event_time', 'host', 'path', 'status'])
    tw = []
    for log_id, source, line_no, line, o in recs:
        h = o.get('host') if o is not None else None
        tw.append(('weblogs', h if isinstance(h, str) else None, line))
    check('topic_write', tw, ['topic', 'key', 'value'])
    s1 = tr[tr.topic == 'stream1']
    check('stream_cumulative_rate', [(len(s1) / 10,)] if len(s1) else [], ['rps'])
    def wins(df, length, slide):
        c = collections.Counter()
        for t in df.timestamp:
            us = int(t.value // 1000) if hasattr(t, 'value') else int(t.timestamp() * 1e6)
            s = us // (slide * 1000000) * slide
            k = s
            while k > (us / 1e6) - length:
                c[k] += 1; k -= slide
        return c
    iw = wins(s1, 10, 10)
    check('stream_interval_rate', [(dt.datetime.fromtimestamp(k, dt.timezone.utc), c, c // 10) for k, c in iw.items()], ['window_start', 'records', 'rate'])
    pt = []
    for t, g in tr.groupby('topic'):
        pt += [(t, dt.datetime.fromtimestamp(k, dt.timezone.utc), c, c // 10) for k, c in wins(g, 10, 10).items()]
    check('stream_rate_per_topic', pt, ['topic', 'window_start', 'records', 'rate'])
    sw = wins(s1, 60, 10)
    check('stream_sliding_rate', [(dt.datetime.fromtimestamp(k, dt.timezone.utc), c, c / 60) for k, c in sw.items()], ['window_start', 'records', 'rate'])
    wl = trd[(trd.topic == 'weblogs') & trd.key.notna()]
    ks = [(k, len(g), g.timestamp.min(), g.timestamp.max()) for k, g in wl.assign(k=wl.key.map(u8)).groupby('k')]
    check('stream_key_state', ks, ['key', 'records', 'first_seen', 'last_seen'])
    check('topic_stream_decode', [(r.topic, r.partition, r.offset, r.timestamp, u8(r.key), u8(r.value)) for r in tr.itertuples()], ['topic', 'partition', 'offset', 'timestamp', 'key', 'value'])
    pu = trd[(trd.topic == 'price-updates') & trd.key.notna()]
    live = []
    import csv, io
    for k, g in pu.assign(k=pu.key.map(u8)).groupby('k'):
        r = g.sort_values(['partition', 'offset']).iloc[-1]
        if r.value is None: continue
        f = next(csv.reader(io.StringIO(u8(r.value))))
        live.append((k, int(f[1]), dt.date.fromisoformat(f[2][:10]), f[3]))
    check('price_updates_apply', live, ['transaction_id', 'price', 'transfer_date', 'postcode'])

    # --- lag and disorder reports
    lag = collections.Counter()
    for log_id, source, line_no, line, o in recs:
        if o is None: continue
        ts = parse_time(o.get('time'))
        if ts is None: continue
        m = re.search(r'(web-[0-9]+)/access-([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', source)
        if not m: continue
        a = dt.date.fromisoformat(m.group(2))
        lag[(m.group(1), a, (a - ts.date()).days)] += 1
    check('log_arrival_lag', [(*k, c) for k, c in lag.items()], ['server', 'arrival_day', 'lag_days', 'records'])
    dis = []
    for (t, p), g in trd.groupby(['topic', 'partition']):
        mx = None; ooo = 0; md = 0.0
        for r in g.sort_values('offset').itertuples():
            if mx is not None:
                d = (mx - r.timestamp).total_seconds()
                if d > 0: ooo += 1; md = max(md, d)
            mx = r.timestamp if mx is None else max(mx, r.timestamp)
        dis.append((t, p, len(g), ooo, md))
    check('topic_partition_disorder', dis, ['topic', 'partition', 'records', 'out_of_order', 'max_delay_seconds'])

    # --- near-duplicate files
    sets = collections.defaultdict(set)
    for name in ('text_lines', 'text_revisions'):
        for r in load(sf, name).itertuples(): sets[r.path].update(toks(r.value))
    holders = collections.defaultdict(list)
    for path in sorted(sets):
        if sets[path]: holders[frozenset(sets[path])].append(path)
    similar = [(paths[0], p, 1.0) for paths in holders.values() for p in paths[1:]]
    for a, b in itertools.combinations(holders, 2):
        if len(a & b) / len(a | b) >= 0.8: similar.append((*sorted((holders[a][0], holders[b][0])), len(a & b) / len(a | b)))
    check('near_duplicate_files', similar, ['path_a', 'path_b', 'similarity'])

    # --- purchase funnel and field types
    reached = collections.defaultdict(lambda: [0, 0, 0])
    funnel = ('/product', '/cart', '/checkout')
    for host, g in ingest(sf).dropna(subset=['host']).groupby('host'):
        start = last = None
        at = 0
        for r in [*g.sort_values(['ts', 'log_id']).itertuples(), None]:
            if last is None or r is None or (r.ts - last).total_seconds() > 1800:
                if last is not None:
                    for i in range(3): reached[start.date()][i] += at > i
                if r is None: break
                start, at = r.ts, 0
            last = r.ts
            page = (r.path or '').split('?')[0]
            if at < 3 and (page == funnel[at] or page.startswith(funnel[at] + '/')): at += 1
    check('log_purchase_funnel', [(d, i + 1, n) for d, c in reached.items() for i, n in enumerate(c)], ['day', 'step', 'sessions'])
    seen = collections.defaultdict(list)
    for log_id, source, line_no, line, o in recs:
        for name, value in ({'_corrupt_record': line} if o is None else o).items():
            seen[name].append(value)
    check('log_schema', [(n, type_of(v), sum(x is not None for x in v)) for n, v in seen.items()], ['field', 'type', 'filled'])

    # --- comparable sales and the price index
    current = merge_current(sf)
    current['pc'] = current.postcode.map(norm_pc)
    current['day'] = current.date_of_transfer.map(lambda t: t.date().toordinal())
    where = {}
    for r in project(load(sf, 'postcode_cells'), PCS).sort_values('pk').itertuples():
        try: where.setdefault(r.postcode, (float(r.latitude), float(r.longitude)))
        except (TypeError, ValueError): pass
    sold = current[current.price.notna() & current.pc.isin([p for p in where if p is not None])]
    lat, lon = np.radians(np.array([where[p] for p in sold.pc])).T
    price, day, kind = sold.price.to_numpy(float), sold.day.to_numpy(), sold.property_type.to_numpy()
    compared = []
    for i, r in enumerate(sold.itertuples()):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        like = (2 * 6371 * np.arcsin(np.sqrt(h)) <= 1) & (day < day[i]) & (day >= day[i] - 365) & (kind == kind[i])
        compared.append((r.transaction_id, int(r.price), int(like.sum()), price[like].mean() if like.any() else None))
    check('comparable_sales', compared, ['transaction_id', 'price', 'comparables', 'avg_price'])
    pairs = []
    resold = current[current.pc.notna() & (current.price > 0)]
    street = resold.street.map(lambda x: x.strip(' ').upper() if isinstance(x, str) else None)
    for _, g in resold.assign(street=street).groupby(['pc', 'paon', 'saon', 'street'], dropna=False):
        g = list(g.sort_values(['date_of_transfer', 'last_id']).itertuples())
        pairs += [(a.date_of_transfer.year, b.date_of_transfer.year, math.log(b.price / a.price)) for a, b in zip(g, g[1:])]
    pairs = [p for p in pairs if p[0] != p[1]]
    linked = {min((p[0] for p in pairs), default=None)}
    for _ in range(100): linked |= {y for p in pairs if linked & set(p[:2]) for y in p[:2]}
    years = sorted(y for y in linked if y is not None)
    pairs = [p for p in pairs if p[0] in linked]
    design = np.array([[(y == p[1]) - (y == p[0]) for y in years[1:]] for p in pairs], dtype=float).reshape(len(pairs), -1)
    level = [0, *np.linalg.lstsq(design, np.array([p[2] for p in pairs]), rcond=None)[0]] if pairs else []
    check('sale_price_index', [(y, 100 * math.exp(b), sum(y in p[:2] for p in pairs)) for y, b in zip(years, level)], ['year', 'index_value', 'pairs'])

    # --- replayed topics and live district prices
    again = []
    for _, g in trd.groupby(['topic', 'partition']):
        again += [(r.topic, r.partition, i + 1, r.key, r.value, r.timestamp) for i, r in enumerate(g.sort_values('offset').itertuples())]
    check('topic_replay', again, ['topic', 'partition', 'replay_no', 'key', 'value', 'timestamp'])
    named = {}
    for r in project(load(sf, 'postcode_cells'), {'postcode': ('address', 'county'), 'district': ('address', 'district')}).sort_values('pk').itertuples():
        named.setdefault(r.postcode, r.district)
    by_district = collections.defaultdict(list)
    for key, sale_price, _, postcode in live:
        by_district[named.get(postcode)].append(sale_price)
    check('stream_district_prices', [(d, len(v), sum(v) / len(v)) for d, v in by_district.items()], ['district', 'sales', 'avg_price'])
    # --- revised files, listings, price levels, stored summaries
    files = collections.defaultdict(list)
    for name in ('text_lines', 'text_revisions'):
        for r in load(sf, name).sort_values(['line_no', 'line_id']).itertuples(): files[name, r.path].append(r.value.removesuffix('\r'))
    sets = {k: {x for x in v if x.strip()} for k, v in files.items()}
    diffs = []
    for (name, path), own in sets.items():
        if name != 'text_revisions': continue
        shares = {p: (-len(own & x) / len(own | x), p) for (n, p), x in sets.items() if n == 'text_lines' and own & x}
        if shares:
            source = min(shares, key=shares.get)
            old, new = files['text_lines', source], files[name, path]
            diffs.append((path, source, len(old) + len(new) - 2 * common_length(old, new)))
    check('revision_line_diff', diffs, ['path', 'source', 'changes'])

    def part(x): return None if x is None or x != x else re.sub(r'\s+', ' ', x).strip().upper() or None
    cur0 = merge_current(sf)
    props = collections.defaultdict(list)
    for r in cur0.itertuples():
        if norm_pc(r.postcode) and part(r.street):
            props[part(r.paon), part(r.saon)].append((norm_pc(r.postcode).replace(' ', ''), part(r.street), r.date_of_transfer, r.last_id, r.price))
    matches = []
    for r in load(sf, 'sale_listings').itertuples():
        pc, street, best = (part(r.postcode) or '').replace(' ', ''), part(r.street), None
        if pc and street:
            near = {(edits(pc, p[0]) + edits(street, p[1]), p[0], p[1]) for p in props[part(r.paon), part(r.saon)]}
            best = min((n for n in near if n[0] <= 3), default=None)
        sold = sorted((p[2], p[3], p[4]) for p in props[part(r.paon), part(r.saon)] if best and p[:2] == best[1:] and p[2].date() >= r.listed_on)
        matches.append((r.listing_id, r.asking_price, best and best[1], best and best[2], best and best[0], sold[0][2] if sold else None))
    check('property_matches', matches, ['listing_id', 'asking_price', 'postcode', 'street', 'edits', 'sold_price'])

    periods = []
    priced = cur0[cur0.price > 0].assign(month=lambda x: x.date_of_transfer.dt.strftime('%Y-%m-01'))
    for district, g in priced.groupby('district'):
        months = [(m, len(x), math.log(np.median(x.price))) for m, x in g.groupby('month')]
        def period(a, b):
            w, v = np.array([m[1] for m in months[a:b]]), np.array([m[2] for m in months[a:b]])
            c = (w * v).sum() / w.sum()
            return (w * (v - c) ** 2).sum() + 5, c, int(w.sum())
        least = [(0, [])]
        for b in range(1, len(months) + 1):
            least.append(min(((least[a][0] + period(a, b)[0], [*least[a][1], (a, b)]) for a in range(b)), key=lambda x: x[0]))
        periods += [(district, months[a][0], months[b - 1][0], period(a, b)[2], math.exp(period(a, b)[1])) for a, b in least[-1][1]]
    check('price_change_points', periods, ['district', 'first_month', 'last_month', 'sales', 'level'])

    def ranges_hold(got):
        by_day = {d: g for d, g in ing.groupby('day')}
        if sorted(r[0] for r in got) != sorted(d.isoformat() for d in by_day): return False, 'days'
        for day, hosts, *quantiles in got:
            end = dt.date.fromisoformat(day)
            g = pd.concat([x for d, x in by_day.items() if 0 <= (end - d).days < 7])
            if abs(hosts - g.host.nunique()) > 0.05 * g.host.nunique(): return False, (day, hosts)
            sizes = np.sort(g.bytes.dropna().to_numpy(dtype=float))
            for q, v in zip((0.5, 0.95), quantiles):
                if not len(sizes):
                    if v is not None: return False, (day, v)
                    continue
                low, high, rank = np.searchsorted(sizes, v, 'left') + 1, np.searchsorted(sizes, v, 'right'), math.ceil(q * len(sizes))
                if low > high or low - 0.01 * len(sizes) > rank or high + 0.01 * len(sizes) < rank: return False, (day, q, v)
        return True, ''
    check('log_sketch_range', None, ['day', 'hosts', 'p50', 'p95'], approx=ranges_hold)
    return found


def type_of(values):
    """The narrowest type of JSON values, as the field report names it."""
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, bool) for v in values): return 'boolean'
    if values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return 'bigint' if all(isinstance(v, int) and -2**63 <= v < 2**63 for v in values) else 'double'
    if values and all(isinstance(v, list) for v in values): return f'array<{type_of([x for v in values for x in v])}>'
    if values and all(isinstance(v, dict) for v in values):
        names = sorted({n for v in values for n in v})
        return 'struct<' + ','.join(f'{n}:{type_of([v.get(n) for v in values])}' for n in names) + '>'
    return 'string'
