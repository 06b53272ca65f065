"""SQL expressions for ratios and monetary amounts."""


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null when the denominator is 0 or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Like :func:`ratio`, but return 0 instead of null."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or 0 when the total is 0."""
    return ratio_or_zero(f"100D * {part}", total)


def paid_share(amount_due: str = "amount_due", sub_total: str = "sub_total") -> str:
    """Return the ratio of amount due to subtotal: below 1 if discounted, above 1 if surcharged."""
    return ratio_or_zero(amount_due, sub_total)


def unit_price_cents(price: str, quantity: str) -> str:
    """Return the unit price in whole cents, rounded half up.

    The multiplier includes an epsilon because floating-point division can land just below an exact
    half (13.35 / 6).
    """
    return f"floor({price} / {quantity} * 100.0000000000001D + 0.5D)"


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals to avoid BIGINT overflow."""
    return f"(CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(19, 0)))"


def fraction_sort_key(numerator: str, denominator: str) -> str:
    """Build an exact sort key for count ratios in [0, 1], where doubles would create false ties.

    The key holds the first 36 decimal places, enough to distinguish ratios of counts below 10^18.
    """
    scale = str(10**18)
    scaled = exact_product(numerator, scale)
    remainder = exact_product(f"{scaled} % {denominator}", scale)
    return f"struct({scaled} DIV {denominator}, {remainder} DIV {denominator})"
