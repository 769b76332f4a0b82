"""Cluster displaced households into resettlement sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wayleave.operators.clustering import cluster_points
from wayleave.operators.frames import skew_join
from wayleave.plans.corridor import find_shape_hits
from wayleave.plans.layers import PARCEL_KEY, current_shapes, shape_centre
from wayleave.plans.owners import filter_owners_losing_all_houses
from wayleave.plans.registers import taking_group_key, owned_records
from wayleave.session import materialize
from wayleave.sources.registry import Registry


def resettlement_sites(registry: Registry, households_per_site: int = 50) -> DataFrame:
    """Locate each displaced household at the centre of its first mapped house and assign it to the nearest site."""
    houses = registry.only("house")
    losses = (
        skew_join(
            owned_records(houses).withColumn("lot", taking_group_key()),
            find_shape_hits(houses).select(taking_group_key()).distinct(),
            ["lot"],
        )
        .join(current_shapes(houses, *shape_centre()), PARCEL_KEY, "left")
        .groupBy("owner_id")
        .agg(
            count("*").alias("houses"),
            expr("min(struct(num, x, y)) FILTER (WHERE gid IS NOT NULL) AS home"),
        )
    )
    home_locations = materialize(
        filter_owners_losing_all_houses(losses, houses)
        .where("home IS NOT NULL")
        .select("owner_id", "home.x", "home.y")
    )
    site_assignments = home_locations.join(
        cluster_points(home_locations, households_per_site), ["x", "y"]
    )
    return site_assignments.select("owner_id", "x", "y", "site", "site_x", "site_y")
