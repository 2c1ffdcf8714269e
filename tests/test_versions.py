from depotlens.sources.tables import CORE_TABLES
from depotlens.sources.versions import input_version


def test_one_pass_lists_the_files_of_all_tables(spark, sf_dir):
    sc = spark.sparkContext
    sc.setJobGroup("versions", "list input files")
    version = input_version(spark, sf_dir, CORE_TABLES)
    jobs = sc.statusTracker().getJobIdsForGroup("versions")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 2  # one that reads and one that adds up
    assert version == input_version(spark, sf_dir, CORE_TABLES) != input_version(spark, sf_dir, CORE_TABLES[:-1])
