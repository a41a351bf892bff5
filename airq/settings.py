"""Fixed values of the domain: pollutants, units, conversion factors,
air-index thresholds and alarm rules.

These values define the results of the views and alarms, so they are kept
together in one place and passed as defaults to the operators.
"""

# Pollutants kept in the clean table; compared exactly (case and blanks count).
TRACKED_POLLUTANTS = ("pm25", "co", "so2")

# The unit spelling that triggers a conversion to ppm: micro sign U+00B5,
# superscript three U+00B3.  Other spellings are taken as they are.
MICROGRAMS_PER_CUBIC_METRE = "µg/m³"
PPM = "ppm"

# ppm per µg/m³ used by the wide pivot for the two converted gases.
PPM_FACTORS = {"co": 0.000873, "so2": 0.000382}

# Air-index grid: (level, status, pm25 above, co above in ppm, so2 above in ppm).
AIR_INDEX_LEVELS = (
    (1, "LOW", 15.0, 4.0, 0.02),
    (2, "MEDIUM", 30.0, 6.0, 0.06),
    (3, "HIGH", 55.0, 8.0, 0.12),
)

# Default alarm rules: (metric, sum at or above, consecutive periods).
ALARM_RULES = (
    ("concurrent_executions", 500.0, 3),
    ("errors", 1.0, 3),
    ("failed_tasks", 1.0, 1),
    ("cpu_system_load", 0.8, 1),
)
ALARM_PERIOD_SECONDS = 300

# Molar volume of an ideal gas at 25 °C and 1 atm, in litres; ppm per µg/m³
# of a gas is MOLAR_VOLUME / molecular_weight / 1000.
MOLAR_VOLUME_LITRES = 24.45

# Metrics summed per job and week from the all-runs series.
JOB_ROLLUP_METRICS = (
    "bytes_read",
    "bytes_written",
    "elapsed_ms",
    "completed_tasks",
    "failed_tasks",
    "active_executors",
    "cpu_system_load",
)

# Largest dimension table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000
