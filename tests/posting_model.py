"""A small sequential model of the posting rules, used as the oracle in tests.

It applies commands one at a time in seq order with exact decimals, exactly as
the single-row procedures would, so the distributed engine can be compared
with it command by command.
"""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

GATEWAY = "99999999-9999-9999-9999-999999999999"
KNOWN = ("TRANSFER", "HOLD", "SETTLE", "FAIL")


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def load(tables_dir):
    return {n: _rows(tables_dir, n) for n in
            ("accounts", "idempotency_keys", "ledger_transactions", "ledger_lines",
             "posting_commands")}


def run(tables, kinds=KNOWN, unknown_kinds=False, use_fee=True, check_keys=True,
        check_tx=True, require_counterparty=True, require_held_line=False):
    """Return ({seq: decision dict}, [legs]) for the command log."""
    types = {}
    for a in tables["accounts"]:
        types.setdefault(a["id"], a["type"])
    fee_acc = min((i for i, t in types.items() if t == "SYSTEM_FEES"), default=None)
    bal = defaultdict(Decimal)
    for ln in tables["ledger_lines"]:
        bal[ln["account_id"]] += ln["amount"]
    stored_keys = {k["key_value"] for k in tables["idempotency_keys"]}
    latest = {}
    for t in tables["ledger_transactions"]:
        cur = latest.get(t["id"])
        if cur is None or t["created_at"] > cur["created_at"]:
            latest[t["id"]] = t
    legs_of = defaultdict(list)
    for ln in tables["ledger_lines"]:
        legs_of[ln["transaction_id"]].append(ln)
    tx_state = {}
    for tid, t in latest.items():
        susp = sorted((ln for ln in legs_of.get(tid, []) if types.get(ln["account_id"]) == "SUSPENSE"),
                      key=lambda ln: ln["id"])
        src = sorted((ln for ln in legs_of.get(tid, []) if types.get(ln["account_id"]) != "SUSPENSE"),
                     key=lambda ln: ln["id"])
        tx_state[tid] = {"status": t["status"],
                         "susp": susp[0]["account_id"] if susp else None,
                         "held": susp[0]["amount"] if susp else None,
                         "src": src[0]["account_id"] if src else None}
    stored_tx = set(latest)
    claimed_keys, claimed_tx = set(), set()
    decisions, legs = {}, []

    for c in sorted(tables["posting_commands"], key=lambda r: r["seq"]):
        kind, seq = c["kind"], c["seq"]
        if kind not in kinds:
            if unknown_kinds and kind not in KNOWN:
                decisions[seq] = dict(accepted=False, reason="UNKNOWN_KIND", status_after=None,
                                      balance_before=None, source_id=c["source_id"])
            continue
        reason, before = None, None
        if kind in ("TRANSFER", "HOLD"):
            amount = c["amount"]
            fee = (c["fee"] or Decimal(0)) if use_fee else Decimal(0)
            counter = c["dest_id"] if kind == "TRANSFER" else c["suspense_id"]
            src = c["source_id"]
            if src is not None:
                before = bal[src]
            if amount is None or amount <= 0 or fee < 0:
                reason = "INVALID_AMOUNT"
            elif src is None or (require_counterparty and counter is None):
                reason = "MISSING_ACCOUNT"
            elif src != GATEWAY and bal[src] < amount + fee:
                reason = "INSUFFICIENT_BALANCE"
            elif check_keys and (c["idempotency_key"] in stored_keys
                                 or c["idempotency_key"] in claimed_keys):
                reason = "DUPLICATE_KEY"
            elif check_tx and (c["tx_id"] in stored_tx or c["tx_id"] in claimed_tx):
                reason = "DUPLICATE_TX_ID"
            if reason is None:
                fee = fee if kind == "TRANSFER" else Decimal(0)  # a hold's fee is only checked
                bal[src] -= amount + fee
                legs.append((seq, c["tx_id"], 0, src, -(amount + fee)))
                if counter is not None:
                    bal[counter] += amount
                legs.append((seq, c["tx_id"], 1, counter, amount))
                if fee > 0:
                    bal[fee_acc] += fee
                    legs.append((seq, c["tx_id"], 2, fee_acc, fee))
                claimed_keys.add(c["idempotency_key"])
                claimed_tx.add(c["tx_id"])
                tx_state[c["tx_id"]] = {"status": "SETTLED" if kind == "TRANSFER" else "PENDING",
                                        "susp": c["suspense_id"], "held": amount, "src": src}
            status = ("SETTLED" if kind == "TRANSFER" else "PENDING") if reason is None else None
        else:
            st = tx_state.get(c["tx_id"])
            if st is None:
                reason = "UNKNOWN_TX"
            elif st["status"] != "PENDING":
                reason = "NOT_PENDING"
            elif kind == "SETTLE" and (c["dest_id"] is None or require_held_line and st["held"] is None):
                reason = "MISSING_ACCOUNT"
            status = None
            if reason is None:
                target = c["dest_id"] if kind == "SETTLE" else st["src"]
                held = st["held"] if target is not None else None
                if st["susp"] is not None and held is not None:
                    bal[st["susp"]] -= held
                    legs.append((seq, c["tx_id"], 0, st["susp"], -held))
                if held is not None:
                    bal[target] += held
                    legs.append((seq, c["tx_id"], 1, target, held))
                st["status"] = status = "SETTLED" if kind == "SETTLE" else "FAILED"
        decisions[seq] = dict(accepted=reason is None, reason=reason, status_after=status,
                              balance_before=before, source_id=c.get("source_id"))
    return decisions, legs
