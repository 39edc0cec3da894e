"""Truck routes that are unlike those driven otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.operators.lookup import sized_broadcast


def unusual_routes(movements: DataFrame, cfg: EnrichConfig, prior: float = 1.0) -> DataFrame:
    """`haul_equip_id, shift_date, drives, score` and the least likely drive, `from_unit_id, to_unit_id, loaded`.

    A route is what one truck drives on one shift date: loaded from each source to its destination, and empty from
    there to its next source. The score is the mean log10 probability of its drives, where a drive's probability
    is how often all other routes went on from the same place to the same place. `prior` is the weight of how often
    they go there from anywhere, which decides for places seldom left. The lower the score, the odder the route.

    Loads without a truck, time, shift date, source or destination are left out. A truck's loads at one moment
    are taken in the order of their ids. A route's own drives never count for it, however often it repeats them;
    a drive to a place where no other route goes counts as half a drive there.
    """
    route, places = ["haul_equip_id", "shift_date"], ["from_unit_id", "to_unit_id"]
    loads = movements.select(*route, "record_ts", "movement_id", "source_unit_id", "dest_unit_id").dropna()
    then = F.lead("source_unit_id").over(Window.partitionBy(*route).orderBy("record_ts", "movement_id"))
    drives = loads.withColumn("then", then).select(*route, F.inline(F.array(
        F.struct(F.lit(True).alias("loaded"), F.col("source_unit_id").alias("from_unit_id"), F.col("dest_unit_id").alias("to_unit_id")),
        F.struct(F.lit(False).alias("loaded"), F.col("dest_unit_id").alias("from_unit_id"), F.col("then").alias("to_unit_id")))))
    own = drives.where("to_unit_id is not null").groupBy(*route, "loaded", *places).agg(F.count("*").alias("own")).checkpoint(eager=True)

    # How often all routes drive each way, leave each place, reach each place and drive at all.
    ways = own.groupBy("loaded", *places).agg(F.sum("own").alias("all")).checkpoint(eager=True)
    kinds = {"all_from": ["loaded", "from_unit_id"], "all_to": ["loaded", "to_unit_id"], "all_any": ["loaded"]}
    totals = ways
    for name, keys in kinds.items():
        totals = totals.join(sized_broadcast(ways.groupBy(*keys).agg(F.sum("all").alias(name)), cfg.broadcast_bytes), keys)
    totals = sized_broadcast(totals.checkpoint(eager=True), cfg.broadcast_bytes)

    of_route = {f"own{name[3:]}": F.sum("own").over(Window.partitionBy(*route, *keys)) for name, keys in kinds.items()}
    rest = own.withColumns(of_route).join(totals, ["loaded", *places])
    other = {name: F.col(f"all{name}") - F.col(f"own{name}") for name in ("_from", "_to", "_any")}
    anywhere = F.greatest(other["_to"], F.lit(0.5)) / F.greatest(other["_any"], F.lit(1))
    chance = F.log10((F.col("all") - F.col("own") + prior * anywhere) / (other["_from"] + prior))
    return rest.withColumn("chance", chance).groupBy(*route).agg(
        F.sum("own").alias("drives"), (F.sum(F.col("own") * F.col("chance")) / F.sum("own")).alias("score"),
        F.min(F.struct("chance", *places, "loaded")).alias("odd")).select(*route, "drives", "score", *[f"odd.{c}" for c in (*places, "loaded")])
