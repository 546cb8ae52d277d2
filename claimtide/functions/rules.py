"""Validation rules as data.

A rule is ``(reason, ok)``: ``ok`` is a three-valued Column that is true when
the row satisfies the rule.  A row is *valid* when every ``ok`` is true and
*rejected* when some ``ok`` is false.  Because SQL logic is three-valued a
row whose ``ok`` is NULL for some rule and true for the rest is in neither
class; the full-build and incremental rule sets rely on that for NULL
statuses.  The strict rule set is written so that ``ok`` is never NULL, which
makes valid and rejected exact complements.

``reason`` may be ``None``: the incremental rule set rejects missing dates
without naming a reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtide.functions.text import ACCEPTED_STATUSES, is_blank, norm_upper, strip_ws

# Reason codes written to quarantine tables.
MISSING_CLAIM_ID = "MISSING_CLAIM_ID"
MISSING_PATIENT_ID = "MISSING_PATIENT_ID"
MISSING_CLAIM_AMOUNT = "MISSING_CLAIM_AMOUNT"
NEGATIVE_CLAIM_AMOUNT = "NEGATIVE_CLAIM_AMOUNT"
INVALID_CLAIM_STATUS = "INVALID_CLAIM_STATUS"
INVALID_CLAIM_DATE = "INVALID_CLAIM_DATE"
INVALID_UPDATED_AT = "INVALID_UPDATED_AT"
OLDER_DUPLICATE_RECORD = "OLDER_DUPLICATE_RECORD"
MISSING_PATIENT_NAME = "MISSING_PATIENT_NAME"
MISSING_STATE = "MISSING_STATE"
INVALID_STATE = "INVALID_STATE"


@dataclass(frozen=True)
class Rule:
    reason: str | None
    ok: Callable[[], Column]


RuleSet = Sequence[Rule]


def _c(name: str) -> Column:
    return F.col(name)


def _status_ok() -> Column:
    # NULL for a NULL status: such a row is neither valid nor rejected.
    return norm_upper("claim_status").isin(*ACCEPTED_STATUSES)


# Full build of staging from all raw versions: dates are not checked.
FULL_RULES: tuple[Rule, ...] = (
    Rule(MISSING_CLAIM_ID, lambda: _c("claim_id").isNotNull()),
    Rule(MISSING_PATIENT_ID, lambda: _c("patient_id").isNotNull()),
    Rule(MISSING_CLAIM_AMOUNT, lambda: _c("claim_amount").isNotNull()),
    Rule(NEGATIVE_CLAIM_AMOUNT, lambda: _c("claim_amount") >= 0),
    Rule(INVALID_CLAIM_STATUS, _status_ok),
)

# Incremental merge of one landed batch: dates are required but unnamed.
INCREMENTAL_RULES: tuple[Rule, ...] = FULL_RULES + (
    Rule(None, lambda: _c("claim_date").isNotNull()),
    Rule(None, lambda: _c("updated_at").isNotNull()),
)

# Strict validator over normalized values; every ``ok`` is two-valued.
STRICT_RULES: tuple[Rule, ...] = (
    Rule(MISSING_CLAIM_ID, lambda: ~is_blank("claim_id")),
    Rule(MISSING_PATIENT_ID, lambda: ~is_blank("patient_id")),
    Rule(MISSING_CLAIM_AMOUNT, lambda: _c("claim_amount").isNotNull()),
    Rule(NEGATIVE_CLAIM_AMOUNT, lambda: F.coalesce(_c("claim_amount") >= 0, F.lit(True))),
    Rule(INVALID_CLAIM_STATUS, lambda: F.coalesce(_status_ok(), F.lit(False))),
    Rule(INVALID_CLAIM_DATE, lambda: _c("claim_date").isNotNull()),
    Rule(INVALID_UPDATED_AT, lambda: _c("updated_at").isNotNull()),
)

# Member roster rules, first match wins; all two-valued.
PATIENT_RULES: tuple[Rule, ...] = (
    Rule(MISSING_PATIENT_ID, lambda: ~is_blank("patient_id")),
    Rule(MISSING_PATIENT_NAME, lambda: ~is_blank("patient_name")),
    Rule(MISSING_STATE, lambda: ~is_blank("state")),
    Rule(INVALID_STATE, lambda: F.coalesce(norm_upper("state").rlike(r"\A[A-Z]{2}\z"), F.lit(False))),
)


def passes_all(rules: RuleSet) -> Column:
    """True only when every rule holds (NULL when some rule is unknown)."""
    return reduce(lambda a, b: a & b, (r.ok() for r in rules))


def fails_any(rules: RuleSet) -> Column:
    """True when some rule is definitely broken."""
    return reduce(lambda a, b: a | b, (~r.ok() for r in rules))


def first_reason(rules: RuleSet) -> Column:
    """Reason of the first broken rule, NULL when none is (or it is unnamed)."""
    expr = None
    for r in rules:
        value = F.lit(r.reason).cast("string")
        expr = F.when(~r.ok(), value) if expr is None else expr.when(~r.ok(), value)
    return expr


def all_reasons(rules: RuleSet, sep: str = "|") -> Column:
    """Every broken rule's reason, joined in rule order; NULL when clean.

    ``concat_ws`` skips NULLs, so rules that hold contribute nothing.
    """
    parts = [F.when(~r.ok(), F.lit(r.reason)) for r in rules]
    joined = F.concat_ws(sep, *parts)
    return F.when(joined != F.lit(""), joined)


def strip_cols(*names: str) -> dict[str, Column]:
    return {n: strip_ws(n) for n in names}
