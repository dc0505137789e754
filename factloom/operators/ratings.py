"""Ratings from results, each win weighted by the strength of the opponent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

PRECISION = 1e-11
MOST_ROUNDS = 200


def ratings(results: DataFrame, pool: str, winner: str, loser: str) -> DataFrame:
    """Rate all entities of each pool by their results against each other.

    The ratings of a pool are the numbers for which this holds for everyone:
    rating * (2 + games) = 1 + (wins - losses) / 2 + the sum of the ratings of
    all opponents, one for each game. They average 0.5. Returns pool, entity, num_games, rating.

    These equations are solved for all pools at once by conjugate gradients.
    Each round sends every entity's number to its opponents and adds up what
    arrives. Rounds end once all equations hold to within PRECISION; as many
    as there are different kinds of schedules are enough, so a dozen or two.
    """
    sides = F.array(*[
        F.struct(F.col(own).alias("entity"), F.col(other).alias("opponent"), F.lit(sign).alias("won")) for own, other, sign in [(winner, loser, 0.5), (loser, winner, -0.5)]
    ])
    games = results.select(pool, F.inline(sides)).groupBy(pool, "entity", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("won"))
    games = materialize(results.sparkSession, games)
    everyone = Window.partitionBy(pool)

    def ratio(above: Column, below: Column) -> Column:
        return F.coalesce(F.try_divide(F.sum(above).over(everyone), F.sum(below).over(everyone)), F.lit(0.0))

    # From a rating of one half for everyone, an equation is off by half the surplus of wins.
    state = games.groupBy(pool, "entity").agg(F.sum("games").alias("num_games"), F.sum("won").alias("off"))
    state = materialize(results.sparkSession, state.select("*", F.lit(0.5).alias("rating"), F.col("off").alias("step")))
    for _ in range(MOST_ROUNDS):
        if (state.agg(F.max(F.abs("off"))).first()[0] or 0.0) <= PRECISION:
            return state.select(pool, "entity", "num_games", "rating")
        sent = state.select(pool, F.col("entity").alias("opponent"), F.col("step").alias("received"))
        received = games.join(sent, [pool, "opponent"]).groupBy(pool, "entity").agg(F.sum(F.col("games") * F.col("received")).alias("received"))
        moved = state.join(received, [pool, "entity"]).withColumn("change", (F.col("num_games") + 2) * F.col("step") - F.col("received"))
        moved = moved.withColumn("share", ratio(F.col("off") * F.col("off"), F.col("step") * F.col("change")))
        moved = moved.withColumn("still_off", F.col("off") - F.col("share") * F.col("change"))
        moved = moved.withColumn("keep", ratio(F.col("still_off") * F.col("still_off"), F.col("off") * F.col("off")))
        state = materialize(results.sparkSession, moved.select(
            pool, "entity", "num_games", F.col("still_off").alias("off"),
            (F.col("rating") + F.col("share") * F.col("step")).alias("rating"),
            (F.col("still_off") + F.col("keep") * F.col("step")).alias("step"),
        ))
    raise ArithmeticError(f"ratings did not settle within {MOST_ROUNDS} rounds")
