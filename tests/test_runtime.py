from docforge.runtime import path_names, scratch_tables


def test_scratch_tables_are_removed_and_others_stay(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/kept")
    with scratch_tables(spark, "numbers") as store:
        rows = store(spark.read.parquet(f"{scratch}/kept"))
        folder = rows.inputFiles()[0].rsplit("/", 1)[0]
        assert rows.count() == 3 and path_names(spark, folder)
    assert path_names(spark, folder) is None
    assert spark.read.parquet(f"{scratch}/kept").count() == 3
