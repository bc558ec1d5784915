"""Zone lookup CSV, views and the location mask."""

from __future__ import annotations

from farebox.operators import dimensions
from farebox.plans import models
from farebox.sources import warehouse


def test_zone_csv_keeps_literal_na_and_spaces(spark, tmp_path):
    # made-up lookup rows: a literal N/A, a name ending in a space, a quoted comma
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"Airfield","Field Ave","Airfield"\n'
        '264,"Unknown","N/A","N/A"\n'
        '265,"N/A","Outside","N/A"\n'
        '7,"Harborview","Pier 9 ","Boro Zone"\n'
        '8,"Eastmoor","North, Upper","Yellow Zone"\n'
    )
    rows = {r.location_id: r for r in dimensions.dim_zones(dimensions.load_zone_lookup(spark, str(path))).collect()}
    assert rows[264].zone == "N/A" and rows[265].borough == "N/A" and rows[265].service_zone == "N/A"
    assert rows[7].zone == "Pier 9 " and rows[8].zone == "North, Upper"


def test_published_view_is_queryable_by_name(spark, sf001):
    warehouse.publish_view(models.staged_union(spark, sf001), "int_trips_unioned")
    n = spark.sql("SELECT count(*) AS n FROM int_trips_unioned").first().n
    assert n == models.staged_union(spark, sf001).count()
