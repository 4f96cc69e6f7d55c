"""Format doubles for archives by rounding the exact binary value half to even.

``round``, ``bround`` and ``format_string`` start from a double's shortest decimal form, so they
format 0.35 as 0.4 although the stored value is below the midpoint. ``rint`` and ``format_number``
round correctly, but ``format_number`` loses digits of very large values; those take a slow path.
"""

from __future__ import annotations

from sunledger.functions.sql import INFINITY, double

_FORMAT_LIMIT = double(1e12)
_LONG_LIMIT = double(2**63)
_LIMB_BASE = 10**9
_STEP_BITS = 29


def fits_long(value: str) -> str:
    """Check whether the value is within the range of a 64-bit integer. False for NaN."""
    return f"({value} >= -{_LONG_LIMIT} AND {value} < {_LONG_LIMIT})"


def format_archive_value(value: str, is_decimal: str) -> str:
    """Format the value with one decimal place or as an integer; null if it needs a missing-value code.

    Decimals preserve signed zero and may be ``inf``. Integers are never formatted as ``-0``.
    """
    magnitude = f"abs({value})"
    # Large values have so few fractional bits that multiplying the fraction by ten is exact.
    tenths = f"bigint(rint(({magnitude} - bigint({magnitude})) * 10))"
    formatted_large = f"""CASE WHEN {magnitude} < {_LONG_LIMIT}
                     THEN concat(bigint({magnitude}) + {tenths} DIV 10, '.', {tenths} % 10)
                     WHEN {magnitude} < {INFINITY} THEN {_format_large_integer(magnitude)} || IF({is_decimal}, '.0', '')
                     WHEN {magnitude} = {INFINITY} AND {is_decimal} THEN 'inf' END"""
    return f"""CASE WHEN {value} IS NULL THEN NULL
                    WHEN NOT {is_decimal} AND {magnitude} < {_LONG_LIMIT} THEN string(bigint(rint({value})))
                    WHEN {magnitude} < {_FORMAT_LIMIT} THEN format_number({value}, '0.0')
                    ELSE IF({value} < 0, '-', '') || {formatted_large} END"""


def _format_large_integer(magnitude: str) -> str:
    """Format a double beyond the 64-bit range by expanding mantissa * 2^exponent in base 10^9."""
    exponent = f"(int(ceil(log2({magnitude}))) - 62)"
    mantissa = f"bigint({magnitude} / power(2, {exponent}))"
    initial_limbs = f"transform(array(1L, {_LIMB_BASE}, {_LIMB_BASE**2}), unit -> {mantissa} DIV unit % {_LIMB_BASE})"
    factors = f"""array_repeat(1L << {_STEP_BITS}, int({exponent} DIV {_STEP_BITS}))
                  || array(1L << ({exponent} % {_STEP_BITS}))"""
    multiplied_limbs = f"""aggregate(
        limbs, named_struct('low', CAST(array() AS ARRAY<BIGINT>), 'carry', 0L),
        (done, limb) -> named_struct(
            'low', concat(done.low, array((limb * factor + done.carry) % {_LIMB_BASE})),
            'carry', (limb * factor + done.carry) DIV {_LIMB_BASE}),
        done -> concat(done.low, array(done.carry)))"""
    limbs = (
        f"aggregate({factors}, {initial_limbs}, (limbs, factor) -> {multiplied_limbs})"
    )
    digits = f"array_join(transform(reverse({limbs}), limb -> lpad(string(limb), 9, '0')), '')"
    return f"trim(LEADING '0' FROM {digits})"
