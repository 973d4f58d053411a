from sensekit.sources.timeseries import read_timeseries_export


def test_all_empty_readings_dropped_and_missing_field_gives_empty(spark, tmp_path):
    folder = tmp_path / "battery"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        "timestamp,device_id,battery_level,battery_status\n"
        "1,a,50,2\n"
        "2,a,,\n"
        "3,b,,3\n"
        "4,c,70,2\n"
    )
    devices = spark.createDataFrame([("a",), ("b",)], "device_id string")
    schema = "timestamp long, device_id string, battery_level int, battery_status int"
    got = read_timeseries_export(spark, str(folder), ["timestamp", "device_id", "battery_level", "battery_status"], devices, schema)
    assert got.columns == ["timestamp", "device_id", "battery_level", "battery_status"]
    assert sorted(r.timestamp for r in got.collect()) == [1, 3]
    none = read_timeseries_export(spark, str(folder), ["timestamp", "device_id", "battery_scale"])
    assert none.count() == 0 and none.columns == ["timestamp", "device_id", "battery_scale"]
