from tablekit.session import checkpoint_root, cut_lineage, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root + "/tablekit/x-") and a != b


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    cut = cut_lineage(df)
    assert sorted(r.v for r in cut.collect()) == list(range(0, 20, 2))
    assert "LogicalRDD" in cut._jdf.queryExecution().analyzed().toString()
