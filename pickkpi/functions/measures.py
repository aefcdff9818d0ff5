"""Line measures and KPI arithmetic.

All divisions are ``try_divide`` so a zero or missing divisor gives NULL
instead of an error or infinity, and numbers parsed from text accept only a
plain decimal (optional sign, digits, optional fraction).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Text read as a double when it is a plain decimal number, else NULL."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that is NULL for a zero or NULL divisor."""
    return F.try_divide(_col(numerator), _col(denominator))


def exact_sum(value: Column | str) -> Column:
    """A sum of doubles that does not depend on the order of the rows; NULL if all are NULL.

    A value below 10^16 counts to twelve decimals, one below 10^27 to whole
    numbers. What is greater still, or no number, is summed as a double.
    """
    v = _col(value)
    size = F.abs(v)
    parts = [
        F.sum(F.when(size < 1e16, v).cast("decimal(28,12)")),
        F.sum(F.when((size >= 1e16) & (size < 1e27), v).cast("decimal(28,0)")),
        F.sum(F.when(size >= 1e27, v)),
    ]
    return F.when(F.count(v) > 0, sum(F.coalesce(part.cast("double"), F.lit(0.0)) for part in parts))


def level_value(level_code: Column | str) -> Column:
    """Pick-unit size: the last seven characters of the level code as a number."""
    return parse_decimal(F.substring(_col(level_code), -7, 7))


def line_volume(
    quantity: Column | str, pack_size: Column | str, piece_cm3: Column | str, pack_cm3: Column | str
) -> Column:
    """Litres of a line: piece volume below a full pack, pack volume otherwise.

    ``q < p``: ``piece_cm3 * q / 1000``; else ``q / p * pack_cm3 / 1000``
    (packs may be fractional). NULL if an operand is missing or ``p`` is 0 on
    the pack branch.
    """
    q, p = _col(quantity), _col(pack_size)
    return F.when(q < p, _col(piece_cm3) * q / 1000).when(
        q >= p, F.try_divide(q, p) * _col(pack_cm3) / 1000
    )


def line_picks(quantity: Column | str, pack_size: Column | str, level: Column | str) -> Column:
    """Picks of a line: the quantity below the pick-unit size, else quantity / size.

    There is deliberately no ``otherwise``: a missing size or pack size keeps
    the picks missing, and a size of 0 on the division branch gives NULL.
    """
    q, p, v = _col(quantity), _col(pack_size), _col(level)
    return F.when(v < p, q).when(v >= p, F.try_divide(q, v))


def unpacked_flag(pack_size: Column | str, level: Column | str, yes: str = "ja", no: str = "nein") -> Column:
    """``ja`` when the pack had to be opened (pack size above the pick-unit size).

    A pick-unit size of 0 with a positive pack size counts as opened; a
    missing size or pack size gives NULL.
    """
    p, v = _col(pack_size), _col(level)
    opened = F.when(v == 0, p > 0).otherwise(F.try_divide(p, v) > 1)
    return F.when(opened, F.lit(yes)).when(~opened, F.lit(no))


def container_order_key(container_id: Column | str, order_id: Column | str, area_no: int = 1) -> Column:
    """``<container>_<order>_<area number>``; parts are the lines' text as is."""
    return F.concat_ws(
        "_", F.coalesce(_col(container_id), F.lit("")), F.coalesce(_col(order_id), F.lit("")), F.lit(str(area_no))
    )


def stop_list_key(stop_id: Column | str, pick_list_id: Column | str) -> Column:
    """``<stop>_<pick list>``; parts are the lines' text as is."""
    return F.concat_ws("_", F.coalesce(_col(stop_id), F.lit("")), F.coalesce(_col(pick_list_id), F.lit("")))


def route_key(route: Column | str) -> Column:
    """First two characters of the route (the whole route if shorter)."""
    return F.substring(_col(route), 1, 2)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even, as the report's display rounding does.

    A value within 10^-9 of a midpoint counts as the midpoint. So means that
    should be equal round alike, whatever their last digits are.
    """
    scale = float(10**decimals)
    scaled = _col(value) * scale
    midpoint = F.floor(scaled) + F.lit(0.5)
    return F.rint(F.when(F.abs(scaled - midpoint) <= 1e-9 * scale, midpoint).otherwise(scaled)) / scale


def relative_delta(current: Column | str, reference: Column | str) -> Column:
    """``current / reference - 1``; NULL if either is NULL or the reference is 0."""
    return F.try_divide(_col(current), _col(reference)) - 1
