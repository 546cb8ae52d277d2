"""Plain-Python replay of landed batches one at a time, written straight from
the merge rules, to check the set-based replay against."""

import numpy as np
import pandas as pd

WS = ''.join(chr(c) for c in (0x09,0x0A,0x0B,0x0C,0x0D,0x20,0x85,0xA0,0x1680,*range(0x2000,0x200B),0x2028,0x2029,0x202F,0x205F,0x3000))
ACC = {'PAID','PENDING','DENIED'}
def norm(s):
    return None if s is None else s.strip(WS).upper()
def isnull(v):
    return v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT
def split_rows(rows):
    """The rows of one batch that pass every rule, and those that fail one, with the first reason."""
    valid = []
    rejects = []
    for r in rows:
        st = norm(r['claim_status'])
        oks = [not isnull(r['claim_id']), not isnull(r['patient_id']), not isnull(r['claim_amount']),
               None if isnull(r['claim_amount']) else r['claim_amount'] >= 0,
               None if st is None else st in ACC, not isnull(r['claim_date']), not isnull(r['updated_at'])]
        if all(o is True for o in oks):
            v = dict(r); v['claim_status'] = st; valid.append(v)
        elif any(o is False for o in oks):
            reasons = ['MISSING_CLAIM_ID','MISSING_PATIENT_ID','MISSING_CLAIM_AMOUNT','NEGATIVE_CLAIM_AMOUNT','INVALID_CLAIM_STATUS',None,None]
            reason = None
            for o, rs in zip(oks, reasons):
                if o is False:
                    reason = rs; break
            x = dict(r); x['error_reason'] = reason; rejects.append(x)
    return valid, rejects
def replay(stg_rows, rej_rows, batches, null_safe=False):
    """stg_rows: list of dicts; batches: list of (batch_file, list of row dicts) in order.
    With ``null_safe`` a reject with a NULL key part is skipped when an
    identical row is already stored."""
    S = [dict(r) for r in stg_rows]
    R = [dict(r) for r in rej_rows]
    failed = []
    for bf, rows in batches:
        valid, rejects = split_rows(rows)
        # staging merge
        stored_ids = {t['claim_id'] for t in S}
        conflict = False
        newS = []
        for t in S:
            m = [v for v in valid if v['claim_id'] == t['claim_id'] and not isnull(t['updated_at']) and v['updated_at'] > t['updated_at']]
            if len(m) >= 2:
                conflict = True; break
            newS.append(dict(m[0]) if m else t)
        if conflict:
            failed.append(bf); continue
        newS += [dict(v) for v in valid if v['claim_id'] not in stored_ids]
        S = newS
        keys = {(q['claim_id'], q['updated_at']) for q in R if not isnull(q['claim_id']) and not isnull(q['updated_at'])}
        cols = ('claim_id', 'patient_id', 'claim_amount', 'claim_status', 'claim_date', 'updated_at', 'error_reason')
        whole = {tuple(q.get(c) for c in cols) for q in R}
        for x in rejects:
            if isnull(x['claim_id']) or isnull(x['updated_at']):
                if not (null_safe and tuple(x.get(c) for c in cols) in whole):
                    R.append(x)
            elif (x['claim_id'], x['updated_at']) not in keys:
                R.append(x)
    return S, R, failed


def with_member(S, patients):
    """Staged rows joined to each roster row of their member."""
    by_pid = {}
    for p in patients:
        by_pid.setdefault(p['patient_id'], []).append(p)
    return [dict(s, patient_name=p['patient_name'], state=p['state']) for s in S for p in by_pid.get(s['patient_id'], [])]


def mart_source(S, patients, batch_rows):
    ids = {r['claim_id'] for r in batch_rows if not isnull(r['claim_id'])}
    return with_member([s for s in S if s['claim_id'] in ids], patients)


def merge_mart(M, S, patients, batch_rows):
    """One mart merge: returns (new mart, conflict)."""
    src = mart_source(S, patients, batch_rows)
    mart_ids = {m['claim_id'] for m in M}
    out = []
    for m in M:
        newer = [s for s in src if s['claim_id'] == m['claim_id'] and not isnull(m['updated_at'])
                 and s['updated_at'] > m['updated_at']]
        if len(newer) >= 2:
            return M, True
        out.append(dict(newer[0]) if newer else m)
    out += [dict(s) for s in src if s['claim_id'] not in mart_ids]
    return out, False


def replay_with_mart(stg_rows, rej_rows, mart_rows, patients, batches):
    """Staging, quarantine and mart after each batch in order, one at a time."""
    M = [dict(r) for r in mart_rows]
    S = [dict(r) for r in stg_rows]
    R = [dict(r) for r in rej_rows]
    failed_stg, failed_mart = [], []
    for bf, rows in batches:
        S2, R2, f = replay(S, R, [(bf, rows)])
        if f:
            failed_stg.append(bf)
            continue
        S, R = S2, R2
        M, conflict = merge_mart(M, S, patients, rows)
        if conflict:
            failed_mart.append(bf)
    return S, R, M, failed_stg, failed_mart


def ambiguous_keys(table, source):
    """Claim ids with a row in ``table`` that two or more rows of ``source`` are newer than: id,
    oldest version held, the two newest versions offered, rows offered."""
    held, offered = {}, {}
    for t in table:
        if not isnull(t['updated_at']):
            held.setdefault(t['claim_id'], []).append(t['updated_at'])
    for s in source:
        offered.setdefault(s['claim_id'], []).append(s['updated_at'])
    out = []
    for key, versions in offered.items():
        versions.sort(reverse=True)
        if key in held and sum(v > min(held[key]) for v in versions) >= 2:
            out.append((key, min(held[key]), versions[0], versions[1], len(versions)))
    return out


def merge_failures(stg_rows, mart_rows, patients, batches):
    """Ambiguous keys of every batch whose staging merge fails, and of every batch whose mart merge fails."""
    S, M = [dict(r) for r in stg_rows], [dict(r) for r in mart_rows]
    in_staging, in_mart = [], []
    for bf, rows in batches:
        S2, _, failed = replay(S, [], [(bf, rows)])
        if failed:
            in_staging += [(bf, *k) for k in ambiguous_keys(S, split_rows(rows)[0])]
            continue
        S = S2
        M2, conflict = merge_mart(M, S, patients, rows)
        if conflict:
            in_mart += [(bf, *k) for k in ambiguous_keys(M, mart_source(S, patients, rows))]
        M = M2
    return in_staging, in_mart


def dq_counts(S, M):
    ids = {}
    for r in S:
        ids[r['claim_id']] = ids.get(r['claim_id'], 0) + 1
    mart_ids = {m['claim_id'] for m in M}
    return (
        sum(1 for n in ids.values() if n > 1),
        sum(1 for r in S if r['claim_status'] not in ACC),
        sum(1 for r in S if any(isnull(r[c]) for c in ('claim_id', 'patient_id', 'claim_amount', 'claim_date', 'updated_at'))),
        sum(1 for r in S if not isnull(r['claim_amount']) and r['claim_amount'] < 0),
        sum(1 for r in S if r['claim_id'] not in mart_ids),
    )


def audit_counts(rows):
    raw = len(rows)
    valid = rejected = 0
    for r in rows:
        st = norm(r['claim_status'])
        oks = [not isnull(r['claim_id']), not isnull(r['patient_id']), not isnull(r['claim_amount']),
               None if isnull(r['claim_amount']) else r['claim_amount'] >= 0,
               None if st is None else st in ACC, not isnull(r['claim_date']), not isnull(r['updated_at'])]
        valid += all(o is True for o in oks)
        rejected += any(o is False for o in oks)
    return raw, valid, rejected


def replay_runs(stg_rows, rej_rows, mart_rows, patients, batches):
    """Audit outcome of each batch applied in order: (batch_file, status, step,
    raw, valid, rejected, mart rows, five check counts)."""
    M = [dict(r) for r in mart_rows]
    S = [dict(r) for r in stg_rows]
    R = [dict(r) for r in rej_rows]
    out = []
    none5 = (None,) * 5
    for bf, rows in batches:
        S2, R2, f = replay(S, R, [(bf, rows)])
        if f:
            out.append((bf, 'FAILED', 'VALID_CLAIMS_MERGE', None, None, None, None) + none5)
            continue
        S, R = S2, R2
        M2, conflict = merge_mart(M, S, patients, rows)
        if conflict:
            out.append((bf, 'FAILED', 'MART_MERGE', None, None, None, None) + none5)
            continue
        M = M2
        dq = dq_counts(S, M)
        if any(dq):
            out.append((bf, 'FAILED', 'DATA_QUALITY_CHECKS', None, None, None, None) + dq)
        else:
            out.append((bf, 'SUCCESS', None) + audit_counts(rows) + (len(M),) + dq)
    return out
