"""Numbers sent as text: reading values, speeds and cumulative counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[ \t\n\r\f\x0B]"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = rf"^{_WS}*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*\z"
# nan, inf and infinity in any case, signed or not.
SPECIAL_PATTERN = rf"(?i)^{_WS}*[+-]?(nan|inf|infinity){_WS}*\z"
# Counters: optional sign, digits, optional fraction; no exponent.
COUNTER_PATTERN = rf"^{_WS}*[+-]?[0-9]+(\.[0-9]+)?{_WS}*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_number(raw: Column | str) -> Column:
    """True when the text is a number (NaN and infinities included); null text gives null."""
    raw = _col(raw)
    return raw.rlike(NUMBER_PATTERN) | raw.rlike(SPECIAL_PATTERN)


def number_value(raw: Column | str) -> Column:
    """Text -> DOUBLE; NaN for 'nan', null when the text is not a number.

    Decimal commas, underscores, '-', 'n/a', true and empty text are not numbers.
    """
    raw = _col(raw)
    word = F.lower(_strip(raw))
    return (
        F.when(raw.rlike(NUMBER_PATTERN), _strip(raw).try_cast("double"))
        .when(raw.rlike(SPECIAL_PATTERN),
              F.when(word.endswith("nan"), F.lit(float("nan")))
              .when(word.startswith("-"), F.lit(float("-inf")))
              .otherwise(F.lit(float("inf"))))
    )


def is_counter(raw: Column | str) -> Column:
    """True when the text is a counter: optional sign, digits, optional fraction."""
    return _col(raw).rlike(COUNTER_PATTERN)


def counter_value(raw: Column | str) -> Column:
    """Counter text -> BIGINT truncated toward zero ('12.7' -> 12, '-1' -> -1); null if invalid."""
    raw = _col(raw)
    whole = F.regexp_extract(raw, rf"^{_WS}*([+-]?[0-9]+)", 1)
    return F.when(raw.rlike(COUNTER_PATTERN), whole.try_cast("bigint"))


def round_half_even(x: Column | str, places: int = 6) -> Column:
    """Round to ``places`` decimals, ties to even, by scaling (as a spreadsheet export does)."""
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def _sql_pattern(p: str) -> str:
    return p.removeprefix("^").removesuffix(r"\z").replace("'", "''")


def number_sql(col: str) -> str:
    """``number_value`` as DuckDB SQL (reference queries in tests)."""
    strip = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({col}, '{_sql_pattern(NUMBER_PATTERN)}') THEN try_cast({strip} AS DOUBLE) "
            f"WHEN regexp_full_match({col}, '{_sql_pattern(SPECIAL_PATTERN)}') THEN "
            f"(CASE WHEN lower({strip}) LIKE '%nan' THEN 'nan'::DOUBLE WHEN {strip} LIKE '-%' THEN '-inf'::DOUBLE "
            f"ELSE 'inf'::DOUBLE END) END)")


def counter_sql(col: str) -> str:
    """``counter_value`` as DuckDB SQL (reference queries in tests)."""
    return (f"(CASE WHEN regexp_full_match({col}, '{_sql_pattern(COUNTER_PATTERN)}') THEN "
            f"try_cast(regexp_extract({col}, '^{_WS}*([+-]?[0-9]+)', 1) AS BIGINT) END)")
