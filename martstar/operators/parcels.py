"""What distance costs: freight, delivery days and lateness of parcels by how far they travel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import ratio, status_is
from martstar.functions.geo import EARTH_RADIUS_KM, great_circle_km
from martstar.plans.model_sql import with_model

BAND_KM = 500


def delivered_parcels(w) -> DataFrame:
    """One row per delivered order and seller: summed freight, and how the order arrived.

    Lines are reduced to parcels before anything is joined to them, so a seller
    with a large share of all lines is pre-reduced on the map side.
    """
    parcels = w.fact_sales.groupBy("order_key", "seller_key").agg(F.sum("freight_value").alias("freight"))
    delivered = w.dim_order.where(status_is("order_status", "delivered")).select("order_key", "is_late")
    orders = w.fact_orders.select("order_key", "customer_key", "delivery_days").join(delivered, "order_key")
    return parcels.join(orders, "order_key")


def shipping_distance(w) -> DataFrame:
    """Parcels, freight, delivery days and late share by great-circle distance, in bands of 500 km.

    The distance is that between the zip centroids of seller and customer. The
    NULL band holds parcels of which either has no known coordinates.
    """
    centroids = w.dim_geolocation.where("zip_code_prefix is not null")
    at = lambda side: centroids.select(
        F.col("zip_code_prefix").alias(f"{side}_zip_code_prefix"),
        F.col("geolocation_lat").alias(f"{side}_lat"),
        F.col("geolocation_lng").alias(f"{side}_lng"),
    )
    place = lambda dimension, side: (
        dimension.select(f"{side}_key", f"{side}_zip_code_prefix")
        .join(at(side), f"{side}_zip_code_prefix", "left")
        .drop(f"{side}_zip_code_prefix")
    )
    placed = delivered_parcels(w).join(place(w.dim_customer, "customer"), "customer_key").join(place(w.dim_seller, "seller"), "seller_key")
    km = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    return (
        placed.groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("int").alias("distance_km"))
        .agg(
            F.count("*").alias("parcels"),
            ratio(F.sum("freight"), F.count("freight")).alias("avg_freight"),
            ratio(F.sum("delivery_days"), F.count("delivery_days")).alias("avg_delivery_days"),
            ratio(F.count_if("is_late"), F.count("is_late")).alias("late_share"),
        )
        .orderBy(F.col("distance_km").asc_nulls_last())
    )


SHIPPING_DISTANCE_SQL = with_model(f"""
, parcels AS (
    SELECT order_key, seller_key, customer_key, sum(freight_value) AS freight
    FROM delivered_lines GROUP BY ALL
), placed AS (
    SELECT p.freight, f.delivery_days, o.is_late,
           sin(radians(a.geolocation_lat)) * sin(radians(b.geolocation_lat)) + cos(radians(a.geolocation_lat))
             * cos(radians(b.geolocation_lat)) * cos(radians(a.geolocation_lng - b.geolocation_lng)) AS cosine
    FROM parcels p JOIN g_fact_orders f USING (order_key) JOIN g_order o USING (order_key)
    JOIN g_customer c ON c.customer_key = p.customer_key JOIN g_seller s ON s.seller_key = p.seller_key
    LEFT JOIN g_geolocation a ON a.zip_code_prefix = s.seller_zip_code_prefix
    LEFT JOIN g_geolocation b ON b.zip_code_prefix = c.customer_zip_code_prefix
), measured AS (SELECT *, {EARTH_RADIUS_KM} * CASE WHEN cosine > 1 THEN 0 ELSE acos(cosine) END AS km FROM placed)
SELECT CAST(floor(km / {BAND_KM}) * {BAND_KM} AS INTEGER) AS distance_km, count(*) AS parcels,
       CAST(sum(freight) AS DOUBLE) / nullif(count(freight), 0) AS avg_freight, avg(delivery_days) AS avg_delivery_days,
       avg(CAST(is_late AS INTEGER)) AS late_share
FROM measured GROUP BY 1 ORDER BY 1 NULLS LAST
""")
