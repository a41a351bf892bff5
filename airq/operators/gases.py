"""The hand-kept gas conversion table: cleaning, checking and applying it.

A factor is ppm per µg/m³ at 25 °C, which equals 24.45 / molar mass / 1000.
Factors more than 1% away from that value are flagged as inconsistent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq import functions as AF
from airq.operators.enrich import sized_broadcast
from airq.settings import MICROGRAMS_PER_CUBIC_METRE, MOLAR_VOLUME_LITRES, PPM

# Characters stripped from both ends of a gas name.
GAS_PADDING = " \t"


def clean_factors(factors: DataFrame) -> DataFrame:
    """Gas names without padding, with ppm and molar mass."""
    return factors.select(
        F.btrim(F.col("gas"), F.lit(GAS_PADDING)).alias("gas"), "ppm", "molecular_weight"
    )


def check_factors(factors: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each factor with the value expected from its molar mass and a consistency flag."""
    expected = F.lit(MOLAR_VOLUME_LITRES) / F.col("molecular_weight") / F.lit(1000.0)
    return (
        clean_factors(factors)
        .withColumn("expected_ppm", expected)
        .withColumn(
            "consistent",
            F.coalesce(F.abs(F.col("ppm") - F.col("expected_ppm")) <= F.lit(tolerance) * F.col("expected_ppm"), F.lit(False)),
        )
    )


def readings_in_ppm(raw: DataFrame, factors: DataFrame) -> DataFrame:
    """Positive readings of every gas in the table, with the value in ppm.

    µg/m³ (exact spelling) is multiplied by the gas's factor, ppm is kept, and
    any other unit gives a null ppm value.
    """
    table = sized_broadcast(clean_factors(factors).select(F.col("gas").alias("parameter"), F.col("ppm").alias("_factor")))
    rows = raw.select(
        "location", "city", "country", F.col("local").alias("local_time"), "parameter", "unit",
        AF.number("value").alias("value"),
    ).filter(F.col("value") > 0)
    joined = rows.join(table, on="parameter", how="inner")
    value_ppm = (
        F.when(F.col("unit") == MICROGRAMS_PER_CUBIC_METRE, F.col("value") * F.col("_factor"))
        .when(F.col("unit") == PPM, F.col("value"))
    )
    return joined.select(
        "location", "city", "country", "local_time", "parameter", "unit", "value", value_ppm.alias("value_ppm")
    )
