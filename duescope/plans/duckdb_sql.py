"""DuckDB SQL text for the same cleaning rules as the Spark expressions.

The reports keep a plain-SQL statement of what they compute next to their
code; the tests run that SQL in DuckDB over the same tables and compare. These
helpers spell the shared rules (key normalization, date layouts, amounts) so
each statement states them the same way.
"""

from __future__ import annotations

from duescope.functions.labels import OUTCOME_PRIORITY

# White space at the ends of a cell: ASCII controls, Unicode separators and
# the information separators (Python's str.isspace set).
WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def key(c: str) -> str:
    return f"nullif(regexp_replace({strip(c)}, '^([+-]?[0-9]+)\\.0+$', '\\1'), '')"


def blank_null(c: str) -> str:
    return f"CASE WHEN {strip(c)} = '' THEN NULL ELSE {c} END"


def stripped_null(c: str) -> str:
    return f"nullif({strip(c)}, '')"


def ts(c: str) -> str:
    s = strip(c)
    return ("coalesce("
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d') END, "
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%m/%d/%Y %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%m/%d/%Y %H:%M') END, "
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({s}, '%m/%d/%Y') END)")


def date(c: str) -> str:
    return f"CAST({ts(c)} AS DATE)"


def amount(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({s} AS DECIMAL(18,2)) END"


def count(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def mobile(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN regexp_replace({s}, '^0+', '') END"


# Typed payment rows (same columns as the Spark normalization).
PAYMENTS_TYPED = f"""
SELECT {key('customer_id')} AS customer_id, {amount('amt_payment')} AS amount,
       {date('create_date')} AS create_date, {date('received_date')} AS received_date,
       {blank_null('transaction_id')} AS transaction_id, {blank_null('mode')} AS mode,
       {blank_null('presentation_status')} AS presentation_status,
       {blank_null('bounce_reason')} AS bounce_reason, {blank_null('payment_channel')} AS payment_channel,
       {blank_null('payment_from_customer')} AS payment_from_customer, {blank_null('remarks')} AS remarks,
       {blank_null('file_name')} AS file_name
FROM payment_rows"""

PAYMENTS_TYPED_LATEST = f"""
SELECT *, CASE WHEN create_date IS NULL THEN received_date WHEN received_date IS NULL THEN create_date
               ELSE greatest(create_date, received_date) END AS latest_date
FROM ({PAYMENTS_TYPED})"""

# Typed dialer rows.
CALLS_TYPED = f"""
SELECT {key('CustomerID')} AS customer_id, {mobile('mobileNumber')} AS mobile,
       upper({stripped_null('campaignName')}) AS campaign,
       {ts('startDate')} AS start_ts, {ts('answerDate')} AS answer_ts, {ts('endDate')} AS end_ts,
       CAST({ts('startDate')} AS DATE) AS call_day,
       coalesce(upper(disposition) = 'ANSWERED', false) AS answered,
       {count('callDuration')} AS call_seconds, {count('billSeconds')} AS bill_seconds,
       {blank_null('disposition')} AS disposition, {blank_null('hangupCause')} AS hangup_cause,
       {blank_null('circle')} AS circle, {blank_null('operator')} AS operator,
       {blank_null('file_name')} AS file_name
FROM ivr_calls"""

# Labelled agent notes.
PRIORITY_LIST = f"[{', '.join(repr(label) for label in OUTCOME_PRIORITY)}]"

COMMENTS_LABELED = f"""
SELECT id, customer_id, comment_date, disposition, sub_disposition, sub_disposition2, candidate,
       CAST(coalesce(list_position({PRIORITY_LIST}, candidate) - 1, 20) AS INTEGER) AS priority_rank,
       coalesce(list_position({PRIORITY_LIST}, sub_disposition) BETWEEN 1 AND 10, false) AS contactable,
       ptp_date, callback_date
FROM (
  SELECT cc.id, CAST(cc.customer_id AS VARCHAR) AS customer_id, cc.create_date AS comment_date,
         coalesce(dh.header, cs.name) AS disposition, d.disposition AS sub_disposition,
         sd.sub_disposition AS sub_disposition2,
         coalesce(d.disposition, coalesce(dh.header, cs.name)) AS candidate,
         cc.ptp_date, cc.callback_date
  FROM collection_comments cc
  LEFT JOIN comment_types ct ON ct.id = cc.comment_id
  LEFT JOIN collection_status cs ON cs.id = ct.status_id
  LEFT JOIN disposition_header dh ON dh.id = cc.dis_head
  LEFT JOIN disposition d ON d.id = cc.dis_body
  LEFT JOIN sub_disposition sd ON sd.id = cc.dis_sub)"""

ALLOCATION_KEYS = f"SELECT DISTINCT {key('customer_id')} AS customer_id FROM allocation_rows WHERE {key('customer_id')} IS NOT NULL"


def bucket(g: str) -> str:
    return (f"CASE WHEN {g} IS NULL THEN NULL WHEN {g} <= 1 THEN '<=1 month' WHEN {g} <= 3 THEN '1-3 months' "
            f"WHEN {g} <= 6 THEN '3-6 months' WHEN {g} <= 12 THEN '6-12 months' ELSE '>12 months' END")


def month_gap(d: str, as_of: str) -> str:
    return f"abs(12 * (year(DATE '{as_of}') - year({d})) + month(DATE '{as_of}') - month({d}))"
