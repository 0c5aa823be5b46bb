"""Column expressions on small hand-built rows."""

import datetime as dt

from deliverylake.functions import columns as c


def test_delivery_minutes_and_breach_flag(spark):
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(t0, t0 + dt.timedelta(minutes=45)), (t0, t0 + dt.timedelta(minutes=45, seconds=30)), (t0, None),
            (t0, t0 - dt.timedelta(minutes=2))]
    df = spark.createDataFrame(rows, "start timestamp, finish timestamp")
    out = df.select(c.delivery_minutes("start", "finish").alias("m"),
                    c.sla_breached(c.delivery_minutes("start", "finish")).alias("b")).collect()
    assert [r.m for r in out] == [45.0, 45.5, None, -2.0]
    assert [r.b for r in out] == [False, True, False, False]


def test_time_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, h, 30),) for h in (0, 5, 6, 11, 12, 17, 18, 23)], "ts timestamp")
    out = df.select(c.time_of_day("ts").alias("ml"), c.time_period("ts").alias("kpi")).collect()
    assert [r.ml for r in out] == ["Evening", "Evening", "Morning", "Morning", "Afternoon", "Afternoon",
                                   "Evening", "Evening"]
    assert [r.kpi for r in out] == ["Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon",
                                    "Evening", "Evening"]


def test_zone_from_filename(spark):
    names = ["weather_Z3_20240402_07.json", "some/folder_x/weather_Z1_20240401_00.json", "weather.json"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r.z for r in df.select(c.zone_from_filename("name").alias("z")).collect()] == ["Z3", "Z1", None]


def test_round_half_ceiling_and_ratio(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (1.005,), (0.05,), (46.45,)], "x double")
    out = [r.r for r in df.select(c.round_half_ceiling("x", 0).alias("r")).collect()]
    assert out == [-2.0, 3.0, 1.0, 0.0, 46.0]
    one = [r.r for r in df.select(c.round_half_ceiling("x", 1).alias("r")).collect()]
    assert one[3] == 0.1
    z = spark.createDataFrame([(5.0, 0), (5.0, 2)], "a double, b int")
    assert [r.r for r in z.select(c.ratio_or_zero("a", "b").alias("r")).collect()] == [0.0, 2.5]


def test_performance_band_limits_are_inclusive(spark):
    df = spark.createDataFrame([(35.0,), (35.1,), (45.0,), (45.1,)], "x double")
    out = [r.b for r in df.select(c.performance_band("x", 35, 45).alias("b")).collect()]
    assert out == ["good", "warning", "warning", "poor"]


def test_items_round_trip_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["M2", "M1", "M2"],), ([],)], "items array<string>")
    packed = df.select(c.pack_items("items").alias("s"))
    back = packed.select(c.unpack_items("s").alias("items")).collect()
    assert [r.items for r in back] == [["M2", "M1", "M2"], []]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 4),), (dt.date(2024, 5, 6),)], "d date")
    out = df.select(*[v.alias(k) for k, v in c.calendar_columns("d").items()]).collect()
    assert (out[0].weekday, out[0].is_weekend) == (5, True)
    assert (out[1].weekday, out[1].is_weekend, out[1].month) == (0, False, 5)


def test_utc_columns_ignore_the_session_time_zone(spark):
    ts = dt.datetime(2024, 5, 1, 23, 30, 15)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(c.utc_date("ts").alias("d"), c.utc_hour("ts").alias("h"), c.utc_clock("ts").alias("k"),
                      c.time_period("ts").alias("p")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.d, r.h, r.k, r.p) == (dt.date(2024, 5, 1), 23, "23:30:15", "Evening")
