"""Replace a monthly file that its publisher issued again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.keys import surrogate_key
from farebox.functions.timecols import month_text
from farebox.operators.facts import filter_revenue_trips
from farebox.operators.incremental import in_months, replace_trips
from farebox.operators.staging import stage_trips
from farebox.sources import raw
from farebox.sources.warehouse import MONTH_COL, make_folder, table_exists


def replace_reissued_file(
    spark: SparkSession,
    landing_root: str,
    fleet: str,
    file_name: str,
    issue: str,
    raw_path: str,
    zones: DataFrame,
    fact_path: str,
) -> bool:
    """Swap the file's raw rows for those of its new issue and bring the fact in line.

    Only trips with a copy in any issue of the file can change.  Their survivors
    are chosen anew among all raw rows of their pickup months, so a trip that was
    withdrawn leaves the fact unless another file holds a copy, and a corrected one
    may enter it.  Trip keys include the fleet and the pickup, so neither the other
    fleet nor other months are read.

    Returns False, and changes nothing, if the fact reflects this issue already.  A
    stopped run is finished by calling the function again.
    """
    mark = f"{fact_path.rstrip('/')}_issues/{file_name}/{issue}"
    if table_exists(spark, mark):
        return False
    raw.load_reissued_file(spark, landing_root, fleet, raw_path, file_name, issue)
    every_issue = filter_revenue_trips(stage_trips(raw.read_all_issues(spark, raw_path, file_name), fleet))
    touched = every_issue.select(surrogate_key(every_issue.schema).alias("trip_id"), month_text("pickup_datetime").alias("month"))
    months = [row.month for row in touched.select("month").distinct().collect()]
    if months:
        staged = stage_trips(raw.read_raw(spark, raw_path).where(in_months(months, MONTH_COL)), fleet)
        replace_trips(spark, touched.select("trip_id").distinct(), staged, zones, fact_path, months)
    make_folder(spark, mark)
    return True
