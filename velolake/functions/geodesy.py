"""Geodesic distances on the WGS84 ellipsoid.

A spherical formula has up to 0.5% error, enough to push a displacement across the 60 m threshold.
City-scale distances use a closed form accurate to micrometres. Rare long distances, such as an
erroneous jump to (0, 0), are solved iteratively, including for antipodal points.
"""

from velolake.functions.expressions import let

# The WGS84 ellipsoid.
EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

_A = f"{EQUATOR_RADIUS_M}D"
_B = f"{EQUATOR_RADIUS_M * (1 - FLATTENING)}D"
_F = f"{FLATTENING}D"
_SECOND_ECCENTRICITY_SQ = f"{1 / (1 - FLATTENING) ** 2 - 1}D"

_MAX_METRES_PER_DEGREE = 111_700
_SHORT_LINE_DEGREES = 0.4
_BISECTION_STEPS = 32


def geodesic_m(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return the geodesic distance between two points in metres, or null if any coordinate is null."""
    separation_deg = _manhattan_degrees(lat1, lng1, lat2, lng2)
    return f"""CASE
        WHEN {separation_deg} < {_SHORT_LINE_DEGREES}D THEN {_short_geodesic_m(lat1, lng1, lat2, lng2)}
        WHEN {separation_deg} < double('inf') THEN {_long_geodesic_m(lat1, lng1, lat2, lng2)}
    END"""


def distance_m(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return the geodesic distance rounded to whole metres."""
    return f"try_cast(rint({geodesic_m(lat1, lng1, lat2, lng2)}) AS int)"


def may_reach_distance(
    lat1: str, lng1: str, lat2: str, lng2: str, threshold_m: float
) -> str:
    """Build a trigonometry-free prefilter that is true whenever the rounded distance is at least `threshold_m`."""
    return f"({_manhattan_degrees(lat1, lng1, lat2, lng2)} >= {(threshold_m - 0.5) / _MAX_METRES_PER_DEGREE}D)"


def approx_distance_m(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Approximate `distance_m` without iteration. Identical up to 40 km; up to 25% too low at global distances."""
    return f"try_cast(rint({_short_geodesic_m(lat1, lng1, lat2, lng2)}) AS int)"


def to_ecef(lat: str, lng: str) -> tuple[str, str, str]:
    """Convert to ECEF coordinates in metres. Their Euclidean distance never exceeds the geodesic distance."""
    beta = _reduced_latitude(lat)
    return (
        f"{_A} * cos({beta}) * cos(radians({lng}))",
        f"{_A} * cos({beta}) * sin(radians({lng}))",
        f"{_B} * sin({beta})",
    )


def _manhattan_degrees(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return f"(abs({lat2} - {lat1}) + abs({lng2} - {lng1}))"


def _reduced_latitude(lat: str) -> str:
    """Return the latitude on the auxiliary sphere, in radians."""
    return f"atan({1 - FLATTENING}D * tan(radians({lat})))"


def _short_geodesic_m(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Compute the exact chord length and correct it to an arc using the angle between the surface normals."""
    beta1 = _reduced_latitude(lat1)
    beta2 = _reduced_latitude(lat2)
    haversine_lng = f"pow(sin(radians({lng2} - {lng1}) * 0.5D), 2)"
    haversine_lat = f"pow(sin(radians({lat2} - {lat1}) * 0.5D), 2)"
    chord = f"""sqrt(
        pow({_A} * (cos({beta1}) - cos({beta2})), 2) + pow({_B} * (sin({beta1}) - sin({beta2})), 2)
        + 4 * {_A} * {_A} * cos({beta1}) * cos({beta2}) * {haversine_lng})"""
    return f"{chord} * (1 + ({haversine_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {haversine_lng}) / 6)"


def _long_geodesic_m(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Compute the distance by bisecting on the initial azimuth until the geodesic reaches the target longitude.

    The geodesic is reflected to start at the endpoint farther from the equator, in the southern
    hemisphere. Longitude then increases monotonically with azimuth (Karney, "Algorithms for
    geodesics", 2013), so bisection always converges. A first-order correction is applied for the
    residual longitude error, which also handles equatorial geodesics.
    """
    beta_far = _reduced_latitude(f"greatest(abs({lat1}), abs({lat2}))")
    beta_near = _reduced_latitude(
        f"least(abs({lat1}), abs({lat2})) * if({lat1} * {lat2} > 0, -1, 1)"
    )
    delta_lng = f"radians(abs(pmod({lng2} - {lng1} + 180, 360) - 180))"
    lng_error = f"(ends.longitude - {_arc_longitude()})"
    return let(
        "ends",
        f"named_struct('far', {beta_far}, 'near', {beta_near}, 'longitude', {delta_lng})",
        f"""aggregate(
            sequence(2, {_BISECTION_STEPS + 1}),
            pi() / 2,
            (azimuth, step) -> azimuth + if({let("arc", _auxiliary_arc(), lng_error)} > 0, pi(), -pi()) / pow(2, step),
            azimuth -> {let("arc", _auxiliary_arc(), f"{_arc_length()} + {_A} * arc.node * {lng_error}")})""",
    )


def _auxiliary_arc() -> str:
    """Build the great-circle arc on the auxiliary sphere from the far latitude, at `azimuth`, to the near one.

    `node` is the sine of its azimuth at the equator, `sigma` its length, `omega` the longitude it
    spans, and `mid` the cosine of twice its midpoint's distance from the equator crossing.
    """
    sin_alpha0 = "(sin(azimuth) * cos(ends.far))"
    north1 = "(cos(azimuth) * cos(ends.far))"
    north2 = f"sqrt(pow({north1}, 2) + sin(ends.far - ends.near) * sin(ends.far + ends.near))"
    sigma1 = f"atan2(sin(ends.far), {north1})"
    sigma2 = f"atan2(sin(ends.near), {north2})"
    return f"""named_struct(
        'node', {sin_alpha0},
        'tilt', 1 - pow({sin_alpha0}, 2),
        'sigma', {sigma2} + {sigma1},
        'mid', cos({sigma2} - {sigma1}),
        'omega', atan2({sin_alpha0} * sin(ends.near), {north2}) + atan2({sin_alpha0} * sin(ends.far), {north1}))"""


def _arc_longitude() -> str:
    """Return the longitude that `arc` spans on the ellipsoid, using Vincenty's (1975) series."""
    c = f"({_F} / 16 * arc.tilt * (4 + {_F} * (4 - 3 * arc.tilt)))"
    periodic_term = f"{c} * sin(arc.sigma) * (arc.mid + {c} * cos(arc.sigma) * (2 * pow(arc.mid, 2) - 1))"
    return f"(arc.omega - (1 - {c}) * {_F} * arc.node * (arc.sigma + {periodic_term}))"


def _arc_length() -> str:
    """Return the length of `arc` on the ellipsoid, using Vincenty's (1975) series in Helmert's parameter `k`."""
    b = "(k * (1 - 3 * k * k / 8))"
    cubic_term = f"{b} / 6 * arc.mid * (4 * pow(sin(arc.sigma), 2) - 3) * (4 * pow(arc.mid, 2) - 3)"
    delta_sigma = f"{b} * sin(arc.sigma) * (arc.mid + {b} / 4 * (cos(arc.sigma) * (2 * pow(arc.mid, 2) - 1) - {cubic_term}))"
    return let(
        "k",
        f"1 - 2 / (sqrt(1 + {_SECOND_ECCENTRICITY_SQ} * arc.tilt) + 1)",
        f"{_B} * (1 + k * k / 4) / (1 - k) * (arc.sigma - {delta_sigma})",
    )
