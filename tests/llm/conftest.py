from hypothesis import HealthCheck, settings

# Spark keeps the machine under load, so disable Hypothesis timing checks and make examples deterministic.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
