"""Jobs that write tables: refresh merges by link, ingest reruns store nothing new, exports read back equal."""

import glob

from pyspark.sql import functions as F

from platelens.operators import gating
from platelens.plans import ingest, refresh, reports
from platelens.plans.refresh import latest_version
from tests.helpers import assert_same_rows, rows_of


def tables(spark, data_root, name):
    return {t: spark.read.parquet(str(data_root / name / f"{t}.parquet")) for t in
            ("owners", "stored_files", "cell_data", "layouts", "jobs", "job_files", "uploads", "upload_lines")}


def test_refresh_replaces_changed_links_only(spark, data_root, scratch_dir):
    t = tables(spark, data_root, "sf0.001")
    table = f"{scratch_dir}/summaries"
    first = refresh.refresh_well_summaries(spark, t["job_files"], t["stored_files"], t["cell_data"], table)
    expected = gating.well_summary(t["job_files"], t["stored_files"], t["cell_data"])
    assert_same_rows(first, rows_of(expected.toPandas(), first.columns))
    links = sorted(r.link_id for r in t["job_files"].select("link_id").collect())
    changed = (t["job_files"].where(F.col("link_id") != links[0])
               .withColumn("thresholds", F.when(F.col("link_id") == links[1], F.lit("1000")).otherwise(F.col("thresholds"))))
    second = refresh.refresh_well_summaries(spark, changed, t["stored_files"], t["cell_data"], table)
    expected = gating.well_summary(changed, t["stored_files"], t["cell_data"])
    assert_same_rows(second, rows_of(expected.toPandas(), second.columns))
    assert latest_version(spark, table) == 2
    refresh.refresh_well_summaries(spark, changed, t["stored_files"], t["cell_data"], table)
    assert latest_version(spark, table) == 2


def test_ingest_rerun_stores_nothing_new(spark, data_root, scratch_dir):
    t = tables(spark, data_root, "odd")
    args = [t[k] for k in ("uploads", "upload_lines", "stored_files", "jobs", "job_files", "owners", "layouts")]
    first = ingest.ingest_experiments(spark, *args, scratch_dir)
    files_after_first = {p for p in glob.glob(f"{scratch_dir}/*/*.parquet") if "/_runs/" not in p}
    second = ingest.ingest_experiments(spark, *args, scratch_dir)
    files_after_second = {p for p in glob.glob(f"{scratch_dir}/*/*.parquet") if "/_runs/" not in p}
    assert files_after_first == files_after_second
    assert rows_of(first.toPandas(), first.columns) == rows_of(second.toPandas(), second.columns)
    accepted = first.where("accepted").count()
    if accepted:
        links = spark.read.parquet(f"{scratch_dir}/job_files")
        assert links.count() == accepted
        stored = spark.read.parquet(f"{scratch_dir}/stored_files")
        assert stored.select("sha256").distinct().count() == stored.count()
        assert links.where(F.col("file_id").isNull()).count() == 0


def save_request(upload_id, batch_id, owner_id=1, header="Well,Site,Cell,OCT4", layout="grid"):
    """A made-up upload of one plate with two wells, and its lines."""
    upload = {"upload_id": upload_id, "batch_id": batch_id, "owner_id": owner_id, "file_name": "a.csv", "layout_name": layout,
              "thresholds": ["5"], "row_labels": ["x"], "col_labels": ["1", "2"], "well_labels": ["p", "n"],
              "layout_public": False}
    lines = [header, "A1,1,1,7.5", "A2,1,1,2"]
    return upload, [(upload_id, i + 1, text, "\n") for i, text in enumerate(lines)]


def test_ingest_keeps_new_channels_and_reuses_contents_and_layouts(spark, data_root, scratch_dir):
    t = tables(spark, data_root, "sf0.001")
    names = t["uploads"].schema.names

    def ingest_all(*requests):
        uploads = spark.createDataFrame([tuple(u.get(n) for n in names) for u, _ in requests], t["uploads"].schema)
        lines = spark.createDataFrame([x for _, rows in requests for x in rows], t["upload_lines"].schema)
        return ingest.ingest_experiments(spark, uploads, lines, *[t[k].limit(0) for k in (
            "stored_files", "jobs", "job_files", "owners", "layouts")], scratch_dir)

    verdicts = ingest_all(save_request(10, 10), save_request(11, 11), save_request(12, 12, owner_id=2))
    assert verdicts.where("accepted").count() == 3
    ingest_all(save_request(5, 5), save_request(6, 6, header="Well,Site,Cell,SOX2"))
    read = lambda name: spark.read.option("mergeSchema", True).parquet(f"{scratch_dir}/{name}")
    assert sorted(r.oct4 for r in read("cell_data").where("file_id = 10").collect()) == [2.0, 7.5]
    # New ids follow the highest ones handed out before: file 10, link and job 12.
    assert sorted(r.sox2 for r in read("cell_data").where("file_id = 16").collect()) == [2.0, 7.5]
    assert {r.link_id: r.file_id for r in read("job_files").collect()} == {10: 10, 11: 10, 12: 10, 17: 10, 18: 16}
    # The second owner may not use the first one's private layout.
    assert {r.job_id: r.layout_id for r in read("jobs").collect()} == {10: 10, 11: 10, 12: 12, 17: 10, 18: 10}
    assert sorted(r.layout_id for r in read("layouts").collect()) == [10, 12]


def test_ingest_ids_stay_apart_when_the_catalog_grows(spark, data_root, scratch_dir):
    t = tables(spark, data_root, "sf0.001")
    names = t["uploads"].schema.names
    catalog = {k: t[k].limit(0) for k in ("stored_files", "jobs", "job_files", "owners", "layouts")}

    def ingest_one(request):
        upload, lines = request
        uploads = spark.createDataFrame([tuple(upload.get(n) for n in names)], t["uploads"].schema)
        return ingest.ingest_experiments(spark, uploads, spark.createDataFrame(lines, t["upload_lines"].schema),
                                         *catalog.values(), scratch_dir)

    def read(name):
        return spark.read.option("mergeSchema", True).parquet(f"{scratch_dir}/{name}")

    ingest_one(save_request(150, 150))
    for name, key in (("stored_files", "file_id"), ("jobs", "job_id"), ("job_files", "link_id"), ("layouts", "layout_id")):
        catalog[name] = t[name].limit(1).withColumn(key, F.lit(100).cast("long"))
    ingest_one(save_request(50, 50, header="Well,Site,Cell,SOX2"))
    ingest_one(save_request(150, 150))
    links, files = read("job_files"), read("stored_files")
    assert links.count() == links.select("link_id").distinct().count() == read("jobs").count() == 2
    assert files.count() == files.select("file_id").distinct().count() == 2
    owned = links.join(read("cell_data"), "file_id").groupBy("link_id").count().collect()
    assert [r["count"] for r in owned] == [2, 2]
    assert links.join(read("jobs"), "job_id").count() == 2
    # Once the catalog has taken over the stored rows, sending a file again still stores nothing.
    for name in ("stored_files", "job_files", "jobs"):
        catalog[name] = catalog[name].unionByName(read(name).select(catalog[name].columns))
    verdict = ingest_one(save_request(150, 150)).first()
    assert verdict.accepted and verdict.duplicate_of == 150
    assert read("job_files").count() == 2 and read("cell_data").count() == 4


def test_refresh_notices_redelivered_changes_and_rests_otherwise(spark, data_root, scratch_dir):
    t = tables(spark, data_root, "sf0.001")
    links = t["job_files"].withColumn("thresholds", F.when(F.col("link_id") % 2 == 0, F.lit("1;" * 40 + "1"))
                                      .otherwise(F.col("thresholds")))
    file_id = links.where("link_id % 2 = 1").join(t["cell_data"], "file_id").first().file_id
    old = t["cell_data"].where(F.col("file_id") == file_id)
    table = f"{scratch_dir}/summaries"
    refresh.refresh_well_summaries(spark, links, t["stored_files"], old.unionByName(old), table)
    refresh.refresh_well_summaries(spark, links, t["stored_files"], old.unionByName(old), table)
    assert latest_version(spark, table) == 1
    moved = old.withColumn("well", F.lit("Z99"))
    rows = refresh.refresh_well_summaries(spark, links, t["stored_files"], moved.unionByName(moved), table)
    assert {r.plate_row for r in rows.collect()} == {"Z"}


def test_exported_matrices_read_back_equal(spark, data_root, scratch_dir):
    t = tables(spark, data_root, "sf0.001")
    summary = gating.well_summary(t["job_files"], t["stored_files"], t["cell_data"])
    back = reports.export_matrices(spark, summary, f"{scratch_dir}/matrices")
    long = summary.select("link_id", "plate_row", "plate_col", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("n_cells", "n_positive", "pct_positive")])).alias("m")).select(
        "link_id", "m.metric", "plate_row", "plate_col", "m.value")
    assert_same_rows(back, rows_of(long.toPandas(), back.columns))
    files = glob.glob(f"{scratch_dir}/matrices/link_id=*/metric=*/*.txt")
    assert len(files) == summary.select("link_id").distinct().count() * 3
    first_lines = {open(f).readline().split(",")[0] for f in files}
    assert first_lines == {"plate_row"}
