"""From votes to parliamentary seats.

Regions share the seats by largest remainders, parties share a region's seats
by highest averages.  Both are ranks over small tables of sums, so the votes are
read once and no seat depends on the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEATS = 200
THRESHOLD = 5   # percent of a year's votes that a party needs


def region_seats(votes: DataFrame, seats: int = SEATS) -> DataFrame:
    """``(year, region_id, region_seats)`` by largest remainders over all votes.

    A region gets the whole part of its share; the seats left go one each to the
    largest fractional parts, ties to the smaller code.  Years without votes have
    no rows.
    """
    year = Window.partitionBy("year")
    sums = (votes.groupBy("year", "region_id").agg(F.sum("votes").alias("votes"))
            .withColumn("all", F.sum("votes").over(year)).where(F.col("all") > 0))
    product = f"CAST(votes AS DECIMAL(20, 0)) * {int(seats)}"
    shared = sums.select("year", "region_id", F.expr(f"CAST({product} div all AS INT)").alias("whole"),
                         F.expr(f"{product} % all").alias("rest"))
    place = F.row_number().over(year.orderBy(F.desc("rest"), "region_id"))
    left = F.lit(seats) - F.sum("whole").over(year)
    return shared.select("year", "region_id", (F.col("whole") + (place <= left).cast("int")).cast("int").alias("region_seats"))


def seat_allocation(votes: DataFrame, seats: int = SEATS, threshold: int = THRESHOLD) -> DataFrame:
    """``(year, region_id, party_id, party_name, votes, seats)`` of the parties that compete.

    ``votes`` holds ``year, region_id, party_id, party_name, votes``.  A party
    competes with ``threshold`` percent of the year's votes and has a row in every
    region where it has votes.  Within a region each seat goes to the party with
    the largest votes / (seats it has there + 1), ties to more votes, then to the
    smaller id.
    """
    by_region = votes.groupBy("year", "region_id", "party_id", "party_name").agg(F.sum("votes").alias("votes"))
    party, year = Window.partitionBy("year", "party_id"), Window.partitionBy("year")
    competing = (by_region.withColumn("_party", F.sum("votes").over(party)).withColumn("_all", F.sum("votes").over(year))
                 .where(f"votes > 0 AND CAST(_party AS DECIMAL(20, 0)) * 100 >= CAST(_all AS DECIMAL(20, 0)) * {int(threshold)}")
                 .drop("_party", "_all").join(region_seats(by_region, seats), ["year", "region_id"]))
    # Seat k of a party is worth votes / k.  Two such fractions that differ do so by at least
    # 1 / seats**2, so after this scaling their whole parts compare as the fractions do.
    worth = F.expr(f"CAST(votes AS DECIMAL(20, 0)) * {int(seats) ** 2} div _k")
    turns = competing.where(F.col("region_seats") > 0).withColumn("_k", F.explode(F.sequence(F.lit(1), "region_seats")))
    order = Window.partitionBy("year", "region_id").orderBy(F.desc("_worth"), F.desc("votes"), "party_id")
    won = (turns.withColumn("_worth", worth).withColumn("_turn", F.row_number().over(order))
           .where(F.col("_turn") <= F.col("region_seats"))
           .groupBy("year", "region_id", "party_id").agg(F.count("*").cast("int").alias("seats")))
    return (competing.join(won, ["year", "region_id", "party_id"], "left")
            .select("year", "region_id", "party_id", "party_name", "votes",
                    F.coalesce("seats", F.lit(0)).alias("seats")))
