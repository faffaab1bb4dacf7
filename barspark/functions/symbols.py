"""Symbol naming rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTRACT_RE = r"^-?[0-9]+$"
FUTURE_RE = r"^(.*?)(-?[0-9]+)!$"


def contract_number(raw: Column) -> Column:
    """An optional '-' then ASCII digits, read as an integer ('01' is 1); else NULL."""
    return F.when(raw.rlike(CONTRACT_RE), raw.try_cast("int"))


def qualified_symbol(symbol: Column, exchange: Column, contract: Column) -> Column:
    """The service name for a symbol: as is when it holds ':', else
    ``EXCHANGE:SYMBOL`` or ``EXCHANGE:SYMBOL<n>!``; NULL for a bad contract.

    ``contract`` is the raw text; no trimming or case folding anywhere.
    """
    n = contract_number(contract)
    return (
        F.when(symbol.contains(":"), symbol)
        .when(contract.isNull(), F.concat(exchange, F.lit(":"), symbol))
        .when(n.isNotNull(), F.concat(exchange, F.lit(":"), symbol, n.cast("string"), F.lit("!")))
    )


def future_root(qualified: Column) -> Column:
    """The root of a continuous-futures name ``ROOT<n>!``, else NULL."""
    return F.when(qualified.rlike(FUTURE_RE), F.regexp_extract(qualified, FUTURE_RE, 1))


def future_depth(qualified: Column) -> Column:
    """The depth ``n`` of a continuous-futures name ``ROOT<n>!``, else NULL."""
    return F.when(qualified.rlike(FUTURE_RE), F.regexp_extract(qualified, FUTURE_RE, 2).try_cast("int"))
