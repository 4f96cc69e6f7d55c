"""Solar position expressions over the columns ts (UTC), latitude and longitude (degrees north and east)."""

from __future__ import annotations

from sunledger.functions.clock import MINUTE_OF_DAY

SOLAR_CONSTANT = 1361.0

_SEASONAL_ANGLE = "radians(360D * (dayofyear(ts) - 81) / 365)"
_DECLINATION = f"radians(23.45D * sin({_SEASONAL_ANGLE}))"

# Hour angle in degrees from local solar noon, corrected for the equation of time.
HOUR_ANGLE = (
    f"(({MINUTE_OF_DAY} + 9.87D * sin(2 * {_SEASONAL_ANGLE}) - 7.53D * cos({_SEASONAL_ANGLE})"
    f" - 1.5D * sin({_SEASONAL_ANGLE})) / 4 + longitude - 180)"
)

# The cosine of the zenith angle is COS_ZENITH_OFFSET + COS_ZENITH_AMPLITUDE * cos(hour angle).
COS_ZENITH_OFFSET = f"(sin(radians(latitude)) * sin({_DECLINATION}))"
COS_ZENITH_AMPLITUDE = f"(cos(radians(latitude)) * cos({_DECLINATION}))"

# Cosine of the zenith angle, clamped to zero while the sun is below the horizon.
COS_ZENITH = f"greatest(0D, {COS_ZENITH_OFFSET} + {COS_ZENITH_AMPLITUDE} * cos(radians({HOUR_ANGLE})))"
