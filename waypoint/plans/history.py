"""History of a keyed table from its daily snapshots: one row per key and unbroken state."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.schemas import KEYS, columns
from waypoint.sinks.warehouse import KEY_PARTS, SCHEMAS, Warehouse, part_of


def held_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Every stored row once, with the numbers of the first and the last snapshot that its files belong to.

    Snapshots share the files of the parts that didn't change between them, so what is read grows with
    the changes, not with the number of days.
    """
    held: dict[str, list[tuple[int, str | None]]] = defaultdict(list)
    for number, (_, stored) in enumerate(warehouse.marked_dates(table)):
        for part in map(str, range(KEY_PARTS[table])):
            folder = stored.folders.get(part, stored.base)
            if folder:
                held[folder].append((number, part))
    names = columns(SCHEMAS[table])
    spans, own, found = [], [], []
    for folder, places in held.items():
        parts = {part: [n for n, p in places if p == part] for part in {p for _, p in places}}
        version = folder.split("/v=")[1].split("/")[0] if folder.startswith(warehouse.path(table)) else None
        rows = [(version, int(part), numbers[0], numbers[-1]) for part, numbers in parts.items()]
        if version:
            own.append(folder)
            spans += rows
        else:
            # Files stored elsewhere aren't cut into parts.
            given = warehouse.spark.createDataFrame([row[1:] for row in rows], "part int, first int, last int")
            found.append(warehouse.spark.read.parquet(folder).select(*names, part_of(table).alias("part")).join(F.broadcast(given), "part")
                         .select(*names, "first", "last"))
    if own:
        given = warehouse.spark.createDataFrame(spans, "v string, part int, first int, last int")
        found.append(warehouse.read_folders(table, own).join(F.broadcast(given), ["v", "part"]).select(*names, "first", "last"))
    rows = warehouse.spark.createDataFrame([], SCHEMAS[table]).select("*", F.lit(0).alias("first"), F.lit(0).alias("last"))
    for part in found:
        rows = rows.union(part)
    return rows


def snapshot_history(warehouse: Warehouse, table: str) -> DataFrame:
    """One row per key and longest run of successive snapshots in which its row doesn't change.

    NULL equals NULL and the audit time doesn't count. `valid_from` is the day of the run's first snapshot,
    `valid_to` that of its last, NULL if that is the newest. A key that is missing from a snapshot starts a
    new run afterwards.
    """
    days = [day for day, _ in warehouse.marked_dates(table)]
    keys, names = KEYS[table], columns(SCHEMAS[table])
    values = [name for name in names if name not in keys]
    in_turn = Window.partitionBy(*keys).orderBy("first")
    state = F.struct(*values)
    goes_on = (F.lag("last").over(in_turn) + 1 == F.col("first")) & F.lag(state).over(in_turn).eqNullSafe(state)
    runs = (held_rows(warehouse, table).withColumn("_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(in_turn)).groupBy(*keys, "_run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first(state).alias("state")))
    dated = F.array(*map(F.lit, days)) if days else F.array(F.lit(None).cast("string"))
    return runs.select(*keys, F.to_date(dated[F.col("first")]).alias("valid_from"),
                       F.to_date(F.when(F.col("last") < len(days) - 1, dated[F.col("last")])).alias("valid_to"), "state.*")
