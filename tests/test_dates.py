"""Days and months are those of UTC in any session."""

from platelens.operators.catalog import storage_growth_monthly


def test_months_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        files = spark.sql("SELECT 1L AS owner_id, 10L AS size_bytes, timestamp_seconds(0) AS stored_at")
        assert str(storage_growth_monthly(files).first().month) == "1970-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
