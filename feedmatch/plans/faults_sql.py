"""DuckDB SQL stating what the fault-injection jobs return for feed A with seed 7."""

from __future__ import annotations

from feedmatch.plans.validation_sql import int_of, money_of, naive_time_of

# The catalogue in draw order with widths out of 100,000, and each fault's outcome.
WIDTHS = (("id_shift", 500), ("null_date", 400), ("null_client_id", 400), ("null_card_id", 400),
          ("null_amount", 400), ("null_merchant_id", 400), ("date_jitter", 5178), ("date_shift", 5178),
          ("date_future", 5178), ("date_malformed", 5178), ("amount_rounding", 5178), ("amount_change", 5178),
          ("amount_fat_finger", 5178), ("amount_malformed", 5178), ("client_change", 5178),
          ("client_out_of_range", 5178), ("card_change", 5178), ("card_out_of_range", 5178),
          ("merchant_change", 5178), ("merchant_out_of_range", 5178))
OUTCOMES = {"none": "MATCHED", "date_jitter": "MATCHED", "amount_rounding": "MATCHED", "date_shift": "DATE_BREAK",
            "amount_change": "AMOUNT_BREAK", "client_change": "CLIENT_BREAK", "card_change": "CARD_BREAK",
            "merchant_change": "MERCHANT_BREAK", "date_future": "OUT_OF_DOMAIN", "amount_fat_finger": "OUT_OF_DOMAIN",
            "client_out_of_range": "OUT_OF_DOMAIN", "card_out_of_range": "OUT_OF_DOMAIN",
            "merchant_out_of_range": "OUT_OF_DOMAIN", "date_malformed": "UNPARSEABLE",
            "amount_malformed": "UNPARSEABLE", "null_date": "NULL_VALUE", "null_client_id": "NULL_VALUE",
            "null_card_id": "NULL_VALUE", "null_amount": "NULL_VALUE", "null_merchant_id": "NULL_VALUE"}


def draw(stream: str) -> str:
    """The draw of one stream for seed 7, from the first eight hex digits of the MD5 digest."""
    return f"CAST(('0x' || substr(md5('7:' || id || ':{stream}'), 1, 8)) AS BIGINT)"


def _choice() -> str:
    upper, parts = 0, []
    for name, width in WIDTHS:
        upper += width
        parts.append(f"WHEN u % 100000 < {upper} THEN '{name}'")
    return "CASE " + " ".join(parts) + " ELSE 'none' END"


LABELLED = f"""SELECT *, {_choice()} AS fault, CASE WHEN s < 2147483648 THEN -1 ELSE 1 END AS sign
FROM (SELECT id, date, client_id, card_id, amount, merchant_id, {draw('u')} AS u, {draw('m')} AS m, {draw('s')} AS s
      FROM feed_a)"""

FMT = "'%Y-%m-%d %H:%M:%S'"
T = naive_time_of("date")
DATE_AFTER = f"""coalesce(CASE
  WHEN fault = 'date_jitter' THEN strftime({T} + to_seconds(sign * (1 + m % 59)), {FMT})
  WHEN fault = 'date_shift' THEN strftime({T} + to_seconds(120 + m % 10680), {FMT})
  WHEN fault = 'date_future' THEN strftime({T} + INTERVAL 100 YEAR, {FMT})
  WHEN fault = 'date_malformed' THEN strftime({T}, '%d/%m/%Y %H:%M') END, date)"""

M = money_of("amount")
AMOUNT_AFTER = f"""CASE WHEN fault = 'amount_malformed' THEN '#VALUE!' ELSE coalesce(CASE
  WHEN fault = 'amount_rounding' THEN '$' || CAST({M} + sign * 0.01 AS VARCHAR)
  WHEN fault = 'amount_change' THEN '$' || CAST({M} + CAST(sign * (100 + m % 9901) AS DECIMAL(18,0)) * 0.01 AS VARCHAR)
  WHEN fault = 'amount_fat_finger' THEN '$' || CAST({M} + 1000000 AS VARCHAR) END, amount) END"""


def entity_after(col: str, prefix: str, size: int, offset: int) -> str:
    """An entity id after its change or out-of-range fault."""
    v = int_of(col)
    return f"""coalesce(CASE
  WHEN fault = '{prefix}_change' THEN CAST((({v} + 1 + m % {size - 1}) % {size} + {size}) % {size} AS VARCHAR)
  WHEN fault = '{prefix}_out_of_range' THEN CAST({v} + {offset} AS VARCHAR) END, {col})"""


KEY_AFTER = f"coalesce(CASE WHEN fault = 'id_shift' THEN CAST({int_of('id')} + 100000000 AS VARCHAR) END, id)"
CLIENT_AFTER = entity_after("client_id", "client", 1999, 100000)
CARD_AFTER = entity_after("card_id", "card", 6145, 1000000)
MERCHANT_AFTER = entity_after("merchant_id", "merchant", 100343, 1000000)


def nulled(col: str, after: str) -> str:
    """A column after its null fault, else its value after other faults."""
    return f"CASE WHEN fault = 'null_{col}' THEN NULL ELSE {after} END"


ROW_DRAWS_SQL = f"SELECT id AS id_text, {draw('u')} AS u, {draw('m')} AS m, {draw('s')} AS s FROM feed_a"

ASSIGN_FAULTS_SQL = f"SELECT id AS id_text, u, m, s, fault FROM ({LABELLED})"

INJECT_KEY_FAULTS_SQL = f"SELECT id AS id_text, fault, {KEY_AFTER} AS id_after FROM ({LABELLED})"

INJECT_TIME_FAULTS_SQL = f"SELECT id AS id_text, fault, date AS date_before, {DATE_AFTER} AS date_after FROM ({LABELLED})"

INJECT_AMOUNT_FAULTS_SQL = (f"SELECT id AS id_text, fault, amount AS amount_before, {AMOUNT_AFTER} AS amount_after "
                            f"FROM ({LABELLED})")

INJECT_ENTITY_FAULTS_SQL = (f"SELECT id AS id_text, fault, {CLIENT_AFTER} AS client_id_after, "
                            f"{CARD_AFTER} AS card_id_after, {MERCHANT_AFTER} AS merchant_id_after FROM ({LABELLED})")

INJECT_NULLS_SQL = (f"SELECT id, {nulled('date', 'date')} AS date, {nulled('client_id', 'client_id')} AS client_id, "
                    f"{nulled('card_id', 'card_id')} AS card_id, {nulled('amount', 'amount')} AS amount, "
                    f"{nulled('merchant_id', 'merchant_id')} AS merchant_id, fault FROM ({LABELLED})")

CORRUPTED_FEED_SQL = (f"SELECT {KEY_AFTER} AS id, {nulled('date', DATE_AFTER)} AS date, "
                      f"{nulled('client_id', CLIENT_AFTER)} AS client_id, {nulled('card_id', CARD_AFTER)} AS card_id, "
                      f"{nulled('amount', AMOUNT_AFTER)} AS amount, {nulled('merchant_id', MERCHANT_AFTER)} AS merchant_id "
                      f"FROM ({LABELLED})")

FAULT_COUNTS_SQL = f"SELECT fault, count(*) AS rows FROM ({LABELLED}) GROUP BY fault"

EXPECTED_OUTCOMES_SQL = f"""SELECT label, CAST(sum(rows) AS BIGINT) AS rows FROM (
  SELECT CASE fault {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in OUTCOMES.items())} END AS label, rows
  FROM ({FAULT_COUNTS_SQL}) WHERE fault <> 'id_shift'
  UNION ALL SELECT 'MISSING_IN_A', rows FROM ({FAULT_COUNTS_SQL}) WHERE fault = 'id_shift'
  UNION ALL SELECT 'MISSING_IN_B', rows FROM ({FAULT_COUNTS_SQL}) WHERE fault = 'id_shift')
GROUP BY label HAVING sum(rows) > 0"""
