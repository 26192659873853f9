"""DuckDB SQL stating what the validation and matching jobs return, over the stored tables.

Each constant is a complete query over views named like the stored tables (``feed_a``,
``feed_b``), written independently of the Spark code from the feed rules: integers are
an optional sign and digits with surrounding white space, times must have exactly the
``yyyy-MM-dd HH:mm:ss`` shape and read as UTC, money drops one leading ``$``. The tests
run both and compare.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
EARLIEST = "TIMESTAMPTZ '2010-01-01 00:00:00+00'"
FIELDS = ("date", "client_id", "card_id", "amount", "merchant_id")
ID_RANGES = {"client_id": (0, 1998), "card_id": (0, 6144), "merchant_id": (0, 100342)}


def int_of(c: str) -> str:
    """The integer rule: an optional sign and digits, white space around allowed."""
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)"


def naive_time_of(c: str) -> str:
    """The time rule without a zone: exactly yyyy-MM-dd HH:mm:ss and a real calendar time."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def time_of(c: str) -> str:
    """The time rule, read as UTC."""
    return f"timezone('UTC', {naive_time_of(c)})"


def money_of(c: str) -> str:
    """The money rule: one leading $ dropped, then a decimal rounded to cents."""
    return f"TRY_CAST(CASE WHEN starts_with({c}, '$') THEN substr({c}, 2) ELSE {c} END AS DECIMAL(12,2))"


def typed_sql(table: str, extra: str = "") -> str:
    """Raw text and typed value of every feed column, after any ``extra`` columns."""
    return f"""SELECT {extra}id AS raw_id, date AS raw_date, client_id AS raw_client_id, card_id AS raw_card_id,
       amount AS raw_amount, merchant_id AS raw_merchant_id,
       {int_of('id')} AS id, {time_of('date')} AS date, {int_of('client_id')} AS client_id,
       {int_of('card_id')} AS card_id, {money_of('amount')} AS amount, {int_of('merchant_id')} AS merchant_id
FROM {table}"""


def _verdict(raw: str, value: str, ok: str) -> str:
    return (f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN 'NULL_VALUE' WHEN {value} IS NULL THEN 'UNPARSEABLE' "
            f"WHEN NOT ({ok}) THEN 'OUT_OF_DOMAIN' END")


OK_TESTS = {
    "id": "id >= 1",
    "date": f"date BETWEEN {EARLIEST} AND {AS_OF}",
    "amount": "amount BETWEEN -50000 AND 50000",
    **{n: f"{n} BETWEEN {lo} AND {hi}" for n, (lo, hi) in ID_RANGES.items()},
}


def verdicts_sql(table: str, extra: str = "") -> str:
    """Typed values and the verdict of every column."""
    cols = ", ".join(f"{_verdict('raw_' + n, n, OK_TESTS[n])} AS v_{n}" for n in ("id",) + FIELDS)
    return f"SELECT *, {cols} FROM ({typed_sql(table, extra)})"


PARSE_INTEGERS_SQL = f"""SELECT id AS id_text, {int_of('id')} AS id, {int_of('client_id')} AS client_id,
       {int_of('card_id')} AS card_id, {int_of('merchant_id')} AS merchant_id FROM feed_a"""

PARSE_TIMESTAMPS_SQL = f"SELECT id AS id_text, date AS date_text, {time_of('date')} AS date FROM feed_a"

PARSE_MONEY_SQL = f"SELECT id AS id_text, amount AS amount_text, {money_of('amount')} AS amount FROM feed_b"

CHECK_ID_DOMAINS_SQL = f"""SELECT raw_id AS id_text, id >= 1 AS id_ok,
       client_id BETWEEN 0 AND 1998 AS client_ok, card_id BETWEEN 0 AND 6144 AS card_ok,
       merchant_id BETWEEN 0 AND 100342 AS merchant_ok
FROM ({typed_sql('feed_a')})"""

CHECK_TIME_DOMAIN_SQL = f"""SELECT raw_id AS id_text, raw_date AS date_text, {OK_TESTS['date']} AS date_ok
FROM ({typed_sql('feed_b')})"""

CHECK_AMOUNT_DOMAIN_SQL = f"""SELECT raw_id AS id_text, raw_amount AS amount_text, {OK_TESTS['amount']} AS amount_ok
FROM ({typed_sql('feed_b')})"""

FIELD_VERDICTS_SQL = ("SELECT raw_id AS id_text, "
                      + ", ".join(f"v_{n} AS {n}_verdict" for n in ("id",) + FIELDS)
                      + f" FROM ({verdicts_sql('feed_b')})")


DUPLICATE_KEYS_SQL = f"""SELECT id_text, id, copies FROM (
  SELECT id AS id_text, {int_of('id')} AS id, count(*) OVER (PARTITION BY {int_of('id')}) AS copies
  FROM feed_a WHERE {int_of('id')} >= 1) WHERE copies > 1"""

PROFILE_DOMAINS_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS field, min({int_of(n)}) AS min_value, max({int_of(n)}) AS max_value,
       count({int_of(n)}) AS typed_rows, count(*) FILTER (WHERE {n} IS NULL OR {n} = '') AS null_rows,
       count(*) FILTER (WHERE {int_of(n)} IS NULL AND {n} IS NOT NULL AND {n} <> '') AS unparseable_rows
FROM feed_a""" for n in ID_RANGES)


STAMP = "'20250101T000000Z' AS run_id, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS loaded_at"


RUN_STAMP_SQL = f"SELECT id AS id_text, {STAMP} FROM feed_b"
