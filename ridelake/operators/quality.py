"""Data-quality operators over raw trips: quarantine, profiles, spellings, copies and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import fold_label, in_window, trip_day, whole_distance
from ridelake.schema import REPORT_DAY, SOURCE_FILE, TRIP_COLUMNS, DateWindow

BLANK_PATTERN = r"^\s*$"
#: Rows, about, that a task looks through for copies.
ROWS_A_TASK = 200_000
#: Most tasks that rows are dealt out to: up to this many, Spark writes them to their files without sorting them in memory.
MOST_TASKS = 200


def row_copies(rows: DataFrame, name: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Each different row once, with its number of copies as ``name`` (NULL equal to NULL).

    Equal rows meet in one task, and the number of tasks follows the number of rows. Counting
    before rows are sent out would save little, as most rows have no copy, and would hold all
    rows of a piece of a file in memory.
    """
    columns = rows.columns
    tasks = min(rows.count() // rows_a_task + 1, MOST_TASKS)
    return rows.repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def quarantine_reason(window) -> "F.Column":
    """The first reason a raw trip is dropped or degraded by cleaning, else NULL.

    In order: ``no_start_day``, ``outside_window``, ``bad_end`` (an end that is present but
    does not parse) and ``bad_distance`` (a distance that is present but unusable).
    """
    window = DateWindow.of(window)
    start = trip_day("DATA_INICIO")
    return (
        F.when(start.isNull(), F.lit("no_start_day"))
        .when(~in_window(start, window), F.lit("outside_window"))
        .when(F.col("DATA_FIM").isNotNull() & trip_day("DATA_FIM").isNull(), F.lit("bad_end"))
        .when(F.col("DISTANCIA").isNotNull() & whole_distance("DISTANCIA").isNull(), F.lit("bad_distance"))
    )


def rejected_trips(raw: DataFrame, window) -> DataFrame:
    """Every raw trip with a quarantine reason: ``reason``, the seven raw columns, ``src_file``."""
    tagged = raw.select(quarantine_reason(window).alias("reason"), *TRIP_COLUMNS, SOURCE_FILE)
    return tagged.where(F.col("reason").isNotNull())


def column_profile(raw: DataFrame) -> DataFrame:
    """Per raw trip column: rows, NULLs, blanks, unparseable values and distinct values.

    The seven columns are unpivoted into (column, value, unparseable) rows and aggregated
    once; the distinct count is exact (Spark's two-level distinct aggregation).
    """
    unparseable = {
        "DATA_INICIO": trip_day("DATA_INICIO").isNull(),
        "DATA_FIM": trip_day("DATA_FIM").isNull(),
        "DISTANCIA": whole_distance("DISTANCIA").isNull(),
    }
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("value"),
                    (F.col(c).isNotNull() & unparseable.get(c, F.lit(False))).alias("bad"),
                )
                for c in TRIP_COLUMNS
            ]
        )
    ).alias("cell")
    long = raw.select(cells).select("cell.*")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.col("value").rlike(BLANK_PATTERN)).alias("n_blank"),
        F.count_if(F.col("bad")).alias("n_unparseable"),
        F.count_distinct("value").alias("n_distinct"),
    )


def file_profile(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file with trips: row counts, unusable rows, repeated lines and day range.

    Identical rows are first collapsed with their copy count (one shuffle on all columns),
    then summed per file, so repeated lines are counted without comparing rows pairwise.
    """
    copies = row_copies(raw.select(*TRIP_COLUMNS, SOURCE_FILE), "copies")
    start = trip_day("DATA_INICIO")
    per_file = copies.groupBy(SOURCE_FILE).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(start.isNull(), F.col("copies")).otherwise(F.lit(0))).alias("n_no_start_day"),
        F.sum(
            F.when(F.col("DISTANCIA").isNotNull() & whole_distance("DISTANCIA").isNull(), F.col("copies")).otherwise(
                F.lit(0)
            )
        ).alias("n_bad_distance"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.min(start).alias("min_start_day"),
        F.max(start).alias("max_start_day"),
    )
    return per_file.join(files.select(SOURCE_FILE, "landed_at"), SOURCE_FILE, "inner").select(
        SOURCE_FILE,
        "landed_at",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_no_start_day").cast("long").alias("n_no_start_day"),
        F.col("n_bad_distance").cast("long").alias("n_bad_distance"),
        F.col("n_repeated").cast("long").alias("n_repeated"),
        "min_start_day",
        "max_start_day",
    )


def label_spellings(raw: DataFrame, columns=("CATEGORIA", "PROPOSITO")) -> DataFrame:
    """Every distinct spelling of the label columns with its row count and folded form.

    Values are counted first; the accent-folding helper then runs once per distinct value.
    """
    counted = None
    for c in columns:
        part = raw.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        part = part.select(F.lit(c).alias("column_name"), "value", "n_rows")
        counted = part if counted is None else counted.unionByName(part)
    return counted.select("column_name", "value", "n_rows", fold_label("value").alias("folded"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column (NULL equal to NULL)."""
    return row_copies(raw, "n_copies").where(F.col("n_copies") > 1)


def late_arrivals(raw: DataFrame, files: DataFrame, allowed_lag_days: int = 2) -> DataFrame:
    """Per landing day: dated rows, rows later than the allowed lag, and the longest lag.

    The join to the file listing is on ``src_file``; Spark's adaptive execution broadcasts
    the listing only when its measured size is under the broadcast threshold.
    """
    start = trip_day("DATA_INICIO")
    dated = raw.select(SOURCE_FILE, start.alias("start_day")).where(F.col("start_day").isNotNull())
    landed = files.select(SOURCE_FILE, F.to_date("landed_at").alias("landed_day"))
    lag = F.datediff(F.col("landed_day"), F.col("start_day"))
    return (
        dated.join(landed, SOURCE_FILE, "inner")
        .groupBy("landed_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lag > F.lit(allowed_lag_days)).alias("n_late"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def report_checks(bronze: DataFrame, silver: DataFrame, gold: DataFrame, window) -> DataFrame:
    """Laws of a stored run, one row per check: ``check_name, n_violations, passed``.

    ``rows_match``: total trips of the report equal silver and bronze rows (1 if not).
    ``meeting_split``, ``category_bound``, ``distance_order``: report days breaking the law.
    ``days_in_window``: report days outside the window or present more than once.
    """
    window = DateWindow.of(window)
    day = F.col(REPORT_DAY)
    # One tagged row per source: every input contributes counts to a single global aggregate.
    gold_part = gold.select(
        F.lit("gold").alias("src"),
        F.col("QT_CORR").alias("trips"),
        (F.col("QT_CORR_REUNI") + F.col("QT_CORR_NAO_REUNI") != F.col("QT_CORR")).alias("meeting_split"),
        (F.col("QT_CORR_NEG") + F.col("QT_CORR_PESS") > F.col("QT_CORR")).alias("category_bound"),
        ((F.col("VL_MIN_DIST") > F.col("VL_AVG_DIST")) | (F.col("VL_AVG_DIST") > F.col("VL_MAX_DIST"))).alias(
            "distance_order"
        ),
        (~in_window(day, window)).alias("outside"),
        day.alias("day"),
    )
    layer_part = [
        df.select(
            F.lit(name).alias("src"),
            F.lit(1).cast("long").alias("trips"),
            *[F.lit(False).alias(c) for c in ("meeting_split", "category_bound", "distance_order", "outside")],
            F.lit(None).cast("date").alias("day"),
        )
        for name, df in (("bronze", bronze), ("silver", silver))
    ]
    tagged = gold_part.unionByName(layer_part[0]).unionByName(layer_part[1])
    is_gold = F.col("src") == F.lit("gold")
    totals = tagged.agg(
        F.coalesce(F.sum(F.when(is_gold, F.col("trips"))), F.lit(0)).alias("total"),
        F.count_if(F.col("src") == F.lit("silver")).alias("n_silver"),
        F.count_if(F.col("src") == F.lit("bronze")).alias("n_bronze"),
        F.count_if(F.col("meeting_split")).alias("meeting_split"),
        F.count_if(F.col("category_bound")).alias("category_bound"),
        F.count_if(F.col("distance_order")).alias("distance_order"),
        (F.count_if(F.col("outside")) + F.count_if(is_gold) - F.count_distinct(F.col("day"))).alias("days_in_window"),
    )
    rows_match = F.when((F.col("total") == F.col("n_silver")) & (F.col("n_silver") == F.col("n_bronze")), 0).otherwise(1)
    checks = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("rows_match").alias("check_name"), rows_match.cast("long").alias("n_violations")),
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("n_violations"))
                    for name in ("meeting_split", "category_bound", "distance_order", "days_in_window")
                ],
            )
        ).alias("c")
    ).select("c.*")
    return checks.withColumn("passed", F.col("n_violations") == 0)
