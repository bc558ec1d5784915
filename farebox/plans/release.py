"""The monthly run: from landed files to published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import dimensions, facts, marts, quality
from farebox.operators.staging import stage_trips, union_fleets
from farebox.session import prepare_session
from farebox.sources import raw
from farebox.sources.releases import Release

DIMENSIONS_AND_FACT = ("dim_zones", "dim_time", "fct_trips")


def release_marts(spark: SparkSession, landing_root: str, files: dict[str, list[str]], lookup: DataFrame, root: str) -> DataFrame:
    """Load what has landed, set faulty rows aside, build all models and publish them if the fact is sound.

    ``files`` lists each fleet's landed files in landing order; those loaded by an
    earlier run are skipped.  Staged rows that fail an error-severity check go to
    the table ``quarantine`` with the names of all checks they fail, the others feed
    the dimensions, the fact and the marts.  If the fact fails one of its own
    checks, no mart is built and readers keep the earlier ones.

    Returns a row per table with its ``status`` (``published`` or ``held``) and row count.
    """
    prepare_session(spark)
    release = Release(spark, root)
    counts, tagged = {}, []
    zones = release.write("dim_zones", dimensions.dim_zones(lookup))
    for fleet, names in files.items():
        path = f"{root}/raw_{fleet}"
        raw.ingest_trips(spark, landing_root, fleet, path, names)
        rows = raw.read_raw(spark, path)
        counts[f"raw_{fleet}"] = rows.count()
        tagged.append(quality.with_failed_checks(stage_trips(rows, fleet), fleet, zones))
    checked = union_fleets(*tagged)
    faulty = F.size("failed_checks") > 0
    sound = checked.where(~faulty).drop("failed_checks")
    written = {
        "quarantine": release.write("quarantine", checked.where(faulty)),
        "dim_zones": zones,
        "dim_time": release.write("dim_time", dimensions.dim_time(sound)),
        "fct_trips": release.write("fct_trips", facts.fact_trips(sound, zones, by_month=True), by_month=True),
    }
    fact = written["fct_trips"]
    failed = quality.failed_checks(quality.quality_report(spark, None, None, fact, zones))
    if not failed:
        written |= {name: release.write(name, build(fact)) for name, build in marts.MARTS.items()}
    release.publish()
    counts |= {name: table.count() for name, table in written.items()}
    order = [*(f"raw_{fleet}" for fleet in files), "quarantine", *DIMENSIONS_AND_FACT, *marts.MARTS]
    result = [(name, "published" if name in counts else "held", counts.get(name)) for name in order]
    return spark.createDataFrame(result, "table_name string, status string, row_count bigint")
