"""Loading the same definitions again as more files land."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import NoColumnsError
from loadbay.plans import jobs
from loadbay.plans.load import LoadContext, run_load
from loadbay.session import at_once

RELOADED = (jobs.CLAIMS_DAILY, jobs.RX_FILLS, jobs.FEE_SCHEDULE)


def apart(ctx: LoadContext, def_ids: list[int]) -> bool:
    """Whether loads of these definitions can run at the same time: they write different tables and have no SQL to plan."""
    targets = [ctx.zone.definition(d).target for d in def_ids]
    return len({t.table_name for t in targets}) == len(targets) and not any(t.sql for t in targets)


def reload_after_new_deliveries(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """At the end of each quarter, load each of RELOADED over all files landed by then, at the same time if they can.

    Every load replaces the table of the one before.  One row per load that wrote a table: the number of files
    it read, and of rows the table then held.  Loads without files, or whose files give no column, write nothing.
    """
    ctx = jobs.context(spark, root)
    deliveries = ctx.zone.deliveries().select("file_id", "def_id", "landed_at")
    out = []
    for quarter in range(1, 5):
        end = datetime(year + quarter // 4, quarter * 3 % 12 + 1, 1)
        landed = deliveries.where(F.col("landed_at") < F.lit(str(end)))
        counts = dict(landed.where(F.col("def_id").isin(*RELOADED)).groupBy("def_id").count().collect())

        def reload(def_id: int) -> list[tuple]:
            try:
                table = run_load(ctx, def_id, files=landed.where(F.col("def_id") == def_id).select("file_id")).table
            except NoColumnsError:
                return []
            return [(def_id, quarter, counts[def_id], spark.table(table).count())]

        due = [d for d in RELOADED if d in counts]
        for rows in at_once(spark, reload, due) if apart(ctx, due) else map(reload, due):
            out += rows
    return spark.createDataFrame(out, "def_id long, quarter int, files long, row_count long")
