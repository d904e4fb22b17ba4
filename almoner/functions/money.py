"""Money as exported text turned into exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


# A signed decimal with two places at most that are not zero, once '$' and ',' are gone.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)$"


def try_parse_amount(text: Column) -> Column:
    """Strip every ``$`` and ``,`` and read the rest as a signed decimal; null
    when it is no such number or has too many digits.

    ``$1,234.50`` becomes 1234.50, ``12.500`` 12.50 and ``-40.00`` -40."""
    cleaned = F.regexp_replace(text, r"[$,]", "")
    return F.when(cleaned.rlike(AMOUNT_PATTERN), cleaned.try_cast(AMOUNT_TYPE))


def parse_amount(text: Column) -> Column:
    """Like try_parse_amount, but text that is no number raises: a malformed
    ledger amount is an error, not a missing value. Null stays null."""
    problem = F.raise_error(F.concat(F.lit("not an amount: "), text))
    return F.when(text.isNotNull(), F.coalesce(try_parse_amount(text), problem.cast(AMOUNT_TYPE)))
