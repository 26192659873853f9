"""DuckDB SQL that states what the follow-up jobs return, over tables registered under their names."""

_TEXT = "CAST({0} AS varchar)"
_TIME = "strftime(timezone('UTC', {0}), '%Y-%m-%d %H:%M:%S')"
_DIFFERENCES = {
    "date": ("abs(date_diff('second', date_a, date_b)) > 60", _TIME),
    "client_id": ("client_id_a <> client_id_b", _TEXT),
    "card_id": ("card_id_a <> card_id_b", _TEXT),
    "amount": ("abs(amount_a - amount_b) > 0.01", _TEXT),
    "merchant_id": ("merchant_id_a <> merchant_id_b", _TEXT),
}

CLIENT_BREAK_STATEMENTS_SQL = """WITH latest AS (
  SELECT *, run_id = max(run_id) OVER (PARTITION BY id) AS counts FROM load_pairs),
breaks AS (SELECT *, coalesce(client_id_a, client_id_b) AS client_id FROM latest WHERE counts AND status <> 'MATCHED')
""" + "\nUNION\n".join(
    f"SELECT client_id, id, run_id, '{name}' AS field, {text.format(name + '_a')} AS value_a, {text.format(name + '_b')} AS value_b FROM breaks WHERE {differs}"
    for name, (differs, text) in _DIFFERENCES.items())
