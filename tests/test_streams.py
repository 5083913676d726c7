"""Streams resume from their checkpoints and neither lose nor double-count re-delivered rows."""

import duckdb
from pyspark.sql import functions as F

from platelens.operators import wells
from platelens.plans.ingest import ingest_verdicts
from platelens.streaming.ingest import ingest_experiments_stream
from platelens.streaming.release import FACTS, release_save_requests_stream, released_requests
from platelens.streaming.sql_release import RELEASE_SAVE_REQUESTS_STREAM_SQL
from platelens.streaming.uploads import validate_uploads_stream
from platelens.streaming.well_counts import stream_well_counts
from tests.helpers import assert_same_rows, rows_of


def test_well_counts_survive_restart_and_redelivery(spark, data_root, scratch_dir):
    cell_data = spark.read.parquet(str(data_root / "odd" / "cell_data.parquet"))
    order = F.xxhash64("file_id", "line_no")
    first = cell_data.where(order % 3 == 0)
    second = cell_data.where(order % 3 != 0).unionByName(first.limit(50))  # re-delivered rows
    source, checkpoint, table = f"{scratch_dir}/in", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    first.write.parquet(f"{source}/part=1")
    early = stream_well_counts(spark, f"{source}/*", cell_data.schema, checkpoint, table)
    assert_same_rows(early, rows_of(wells.well_counts(first).toPandas(), early.columns))
    second.write.parquet(f"{source}/part=2")
    final = stream_well_counts(spark, f"{source}/*", cell_data.schema, checkpoint, table)
    expected = rows_of(wells.well_counts(cell_data).toPandas(), final.columns)
    assert_same_rows(final, expected)
    again = stream_well_counts(spark, f"{source}/*", cell_data.schema, checkpoint, table)
    assert_same_rows(again, expected)


def test_streaming_ingest_judges_closed_requests_only(spark, data_root, scratch_dir):
    t = {n: spark.read.parquet(str(data_root / "odd" / f"{n}.parquet"))
         for n in ("uploads", "upload_lines", "stored_files", "jobs", "job_files", "owners", "layouts")}
    ups, lines = t["uploads"], t["upload_lines"]
    paths = {k: f"{scratch_dir}/{k}" for k in ("ups", "lines", "ck", "store")}
    catalog = (t["stored_files"], t["jobs"], t["job_files"], t["owners"], t["layouts"])
    # A made-up request: its first file is good, and a bad one follows in a later run.
    first = ups.where("upload_id = %d" % ups.first().upload_id).limit(1).select(
        *[F.lit(9001).cast("long").alias(c) if c in ("upload_id", "batch_id") else F.col(c) for c in ups.columns])
    second = first.withColumn("upload_id", F.lit(9002).cast("long"))
    good = spark.createDataFrame([(9001, i + 1, x, "\n") for i, x in enumerate(
        ["Well,Site,Cell,OCT4", "A1,1,1,5", "A2,1,1,7"])], lines.schema)
    bad = spark.createDataFrame([(9002, 1, "no header", "\n")], lines.schema)

    def run(**closing):
        return ingest_experiments_stream(spark, f"{paths['ups']}/*", ups.schema, f"{paths['lines']}/*", lines.schema,
                                         *catalog, paths["ck"], paths["store"], **closing)

    some = sorted(r.batch_id for r in ups.select("batch_id").distinct().collect())[:2]
    ups.unionByName(first).write.parquet(f"{paths['ups']}/part=1")
    lines.where("line_no > 1").unionByName(good).write.parquet(f"{paths['lines']}/part=1")
    assert run().isEmpty()
    second.write.parquet(f"{paths['ups']}/part=2")
    lines.where("line_no = 1").unionByName(lines.limit(10)).unionByName(bad).write.parquet(f"{paths['lines']}/part=2")
    closed = spark.createDataFrame([(b,) for b in some], "batch_id long")
    assert {r.batch_id for r in run(closed=closed).collect()} == set(some)
    final = run(complete=True)
    all_ups, all_lines = ups.unionByName(first).unionByName(second), lines.unionByName(good).unionByName(bad)
    expected = ingest_verdicts(all_ups, all_lines, *catalog[:4])
    assert_same_rows(final, rows_of(expected.toPandas(), final.columns))
    assert {r.reason for r in final.where("batch_id = 9001").collect()} == {"bad_file", "batch_has_bad_file"}
    links = spark.read.parquet(f"{paths['store']}/tables/job_files")
    assert links.count() == final.where("accepted").count()


def test_requests_are_released_once_when_all_has_arrived(spark, data_root, scratch_dir):
    tables = {n: spark.read.parquet(str(data_root / "odd" / f"{n}.parquet")) for n in FACTS}
    # A made-up file that ends within a bitmap, with lines beyond its announced end.
    extra = {"save_requests": [(7001, 1, None)], "upload_line_counts": [(7001, 32_773, None)],
             "upload_lines": [(7001, i, "", "\n") for i in range(1, 32_780)]}
    for name, rows in extra.items():
        columns = [F.col(f"_{i + 1}").cast(f.dataType).alias(f.name) for i, f in enumerate(tables[name].schema)]
        made = spark.createDataFrame([r[:len(columns)] for r in rows], ", ".join(
            f"_{i + 1} {'string' if isinstance(v, str) else 'long'}" for i, v in enumerate(rows[0][:len(columns)])))
        tables[name] = tables[name].unionByName(made.select(columns))
    tables["uploads"] = tables["uploads"].unionByName(tables["uploads"].limit(1).select(
        *[F.lit(7001).cast("long").alias(c) if c in ("upload_id", "batch_id") else F.col(c) for c in tables["uploads"].columns]))
    sources = {n: (f"{scratch_dir}/{n}/*", df.schema) for n, df in tables.items()}
    table, seen = f"{scratch_dir}/out", []
    for part in range(3):
        for name, df in tables.items():
            rows = df.where(F.pmod(F.xxhash64(*[F.col(c) for c in FACTS[name]]), F.lit(3)) == part)
            rows.unionByName(rows.limit(5)).repartition(1).write.parquet(f"{scratch_dir}/{name}/part={part}")
        final = release_save_requests_stream(spark, sources, f"{scratch_dir}/ck", table)
        seen.append({r.batch_id for r in final.where("released").collect()})
    assert seen[0] <= seen[1] <= seen[2] and 7001 in seen[2] - seen[0]
    assert sorted(r.batch_id for r in released_requests(spark, table).collect()) == sorted(seen[2])
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{scratch_dir}/whole/{name}")
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{scratch_dir}/whole/{name}/*.parquet'")
    assert_same_rows(final, rows_of(con.execute(RELEASE_SAVE_REQUESTS_STREAM_SQL).df(), final.columns))
