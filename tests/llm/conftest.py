"""Disable Hypothesis timing checks, which are unreliable while Spark runs on the same machine."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "beside_spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")
