from sluice.session import fresh_folder


def test_many_folders_are_listed_in_few_tasks(spark):
    root = fresh_folder(spark, "folders-test")
    spark.range(80).selectExpr("id AS file_id", "'text' AS value").write.partitionBy("file_id").text(root)
    context = spark.sparkContext
    context.setJobGroup("listing", "lists the folders")
    try:
        assert spark.read.text(f"{root}/*").count() == 80
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("listing")
              for stage in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= 32
