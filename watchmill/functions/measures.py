"""Business metrics shared by marts and reports."""

from decimal import Decimal


def total_seconds(seconds: str) -> str:
    """Return an exact decimal sum aggregate, which is null if there are no non-null values."""
    return f"CAST(sum({seconds}) AS DECIMAL(20,2))"


def total_seconds_or_zero(seconds: str) -> str:
    return f"coalesce({total_seconds(seconds)}, 0)"


def rounded_rate(numerator: str, denominator: str) -> str:
    """Divide two counts and round half up to 4 decimal places; null if ``denominator`` is 0.

    Decimal division represents ties such as 0.00125 exactly, so they round correctly.
    """
    return f"double(round(try_divide(CAST({numerator} AS DECIMAL(20,0)), {denominator}), 4))"


def completion_ratio(default_ratio: str = "NULL") -> str:
    """Return the fraction of a title watched, capped at 1; null unless its duration is positive.

    ``default_ratio`` is used when ``watch_seconds`` is null.
    """
    ratio = "least(double(watch_seconds) / (duration_min * 60), 1D)"
    return f"IF(duration_min > 0, IF(watch_seconds IS NULL, {default_ratio}, {ratio}), NULL)"


def ad_revenue(impressions: str, cpm_usd: Decimal | str) -> str:
    """Compute revenue from ``impressions`` at the given CPM, rounded half up to cents."""
    return f"CAST({impressions} * {_price_expr(cpm_usd)} * 0.001 AS DECIMAL(20,2))"


def ad_yield(cpm_usd: Decimal | str) -> list[str]:
    """Derive rate and revenue columns from ``ad_opportunities``, ``impressions`` and ``clicks``."""
    return [
        f"{rounded_rate('impressions', 'ad_opportunities')} AS ad_fill_rate",
        f"{rounded_rate('clicks', 'impressions')} AS ctr",
        f"{ad_revenue('impressions', cpm_usd)} AS estimated_revenue_usd",
        f"{_price_expr(cpm_usd)} AS assumed_cpm_usd",
    ]


def _price_expr(amount: Decimal | str) -> str:
    """Cast a number or SQL expression to a decimal price."""
    return f"CAST({amount} AS DECIMAL(10,2))"
