"""Expected win rate of a character per season, shrunk toward the overall rate.

Each rated session contributes ``win_rate * n_matches`` wins out of ``n_matches``
matches.  Per (character, season) the observed rate is W / M; the model treats the
true rates as drawn from a beta prior with mean ``m`` (all wins over all matches) and
strength ``k`` (in matches), estimated by the method of moments from the spread of
observed rates across groups.  The expected rate is (W + k m) / (M + k): groups with
few matches stay near ``m``, well-observed groups keep their own rate.

Group statistics are one aggregate; the prior is two scalars from a second
aggregate over the (small) group table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_outcomes(character_sessions: DataFrame) -> DataFrame:
    """Per (character, season): all sessions, and matches and wins of the rated ones."""
    rated = F.col("win_rate").isNotNull() & F.col("n_matches").isNotNull() & (F.col("n_matches") > 0)
    return (character_sessions.groupBy("character_name", "season")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.coalesce(F.sum(F.when(rated, F.col("n_matches"))), F.lit(0)).cast("double").alias("matches"),
                 F.coalesce(F.sum(F.when(rated, F.col("win_rate") * F.col("n_matches"))), F.lit(0.0))
                 .alias("wins")))


def prior(groups: DataFrame) -> tuple[float, float]:
    """(mean, strength) of the beta prior by the method of moments.

    The strength is infinite when the groups differ no more than chance explains, and
    zero when one group or none is known.
    """
    g = groups.where(F.col("matches") > 0).withColumn("rate", F.col("wins") / F.col("matches"))
    row = g.agg((F.sum("wins") / F.sum("matches")).alias("m"),
                F.var_samp("rate").alias("v"),
                F.avg(1.0 / F.col("matches")).alias("inv_m")).first()
    m, v, inv_m = row["m"], row["v"], row["inv_m"]
    if m is None:
        return 0.0, 0.0
    if v is None:
        return float(m), 0.0
    binomial = m * (1 - m) * inv_m  # spread expected from finite matches alone
    between = v - binomial
    if between <= 0:
        return float(m), float("inf")
    return float(m), max(0.0, float(m * (1 - m) / between - 1))


def character_win_rate_model(character_sessions: DataFrame) -> DataFrame:
    """(character_name, season, n_sessions, matches, observed_win_rate, expected_win_rate, prior_mean, prior_strength)."""
    groups = group_outcomes(character_sessions)
    m, k = prior(groups)
    # Without a spread between groups every group has the mean, however many matches it has.
    expected = F.lit(m) if k == float("inf") else F.coalesce(
        (F.col("wins") + F.lit(k * m)) / F.nullif(F.col("matches") + F.lit(k), F.lit(0.0)), F.lit(m))
    return groups.select(
        "character_name", "season", "n_sessions", F.col("matches").cast("bigint").alias("matches"),
        F.when(F.col("matches") > 0, F.col("wins") / F.col("matches")).alias("observed_win_rate"),
        expected.alias("expected_win_rate"),
        F.lit(m).alias("prior_mean"), F.lit(k).alias("prior_strength"))
