"""Accounting rules: account types, rouble accounts and currency conversion.

String arguments are column names or arbitrary SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from daybook.schemas import MART_AMOUNT, RATE

# Account types. Both letters are Cyrillic; their Latin look-alikes are not valid types.
ACTIVE = "А"
PASSIVE = "П"

# The two currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

# The first five characters of an account number identify its second-order ledger account.
LEDGER_ACCOUNT_LENGTH = 5

# Placeholder for an unknown ledger account, currency or chart level.
UNKNOWN = "?"

# Fallback for a missing exchange rate; also applies to the rouble itself.
DEFAULT_RATE = f"CAST(1 AS {RATE})"


def balance_change(net_debit: str, char_type: str = "char_type") -> Column:
    """Return the balance change: debit minus credit for active accounts, negated for passive accounts.

    The result is null for any other account type.
    """
    return expr(
        f"CASE {char_type} WHEN '{ACTIVE}' THEN {net_debit} WHEN '{PASSIVE}' THEN -({net_debit}) END"
    )


def is_valid_account_type(char_type: str = "char_type") -> Column:
    return expr(f"{char_type} IN ('{ACTIVE}', '{PASSIVE}')")


def is_rouble(currency_code: str = "currency_code") -> Column:
    return expr(f"{currency_code} IN {ROUBLE_CODES}")


def ledger_account(account_number: str = "account_number") -> Column:
    return expr(f"left({account_number}, {LEDGER_ACCOUNT_LENGTH})")


def to_roubles_exact(amount: str, rate: str = "rate") -> Column:
    """Multiply ``amount`` by ``rate``, keeping all ten decimal places.

    Spark reduces the scale of a product whose precision exceeds 38, so the amount, which is in whole
    kopecks or cents, is cast to a narrower decimal first.
    """
    return expr(f"CAST({amount} AS decimal(19,2)) * CAST({rate} AS {RATE})")


def to_roubles(amount: str, rate: str = "rate") -> Column:
    """Multiply ``amount`` by ``rate`` and round once, half away from zero, to the marts' eight decimal places."""
    return to_roubles_exact(amount, rate).cast(MART_AMOUNT)


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(_to_column(amount), lit(0))


def sum_or_zero(amount: Column | str, result_type: str = MART_AMOUNT) -> Column:
    """Return an aggregate that sums ``amount``, defaulting to 0 when there are no non-null values."""
    return coalesce_zero(F.sum(_to_column(amount))).cast(result_type)


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value
