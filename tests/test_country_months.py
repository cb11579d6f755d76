"""Readings grouped before the shift to local time fall in the right local months."""

from pyspark.sql import functions as F

from stratus.functions.timefuncs import shift_hours
from stratus.plans.country_stats import shifted_together


def test_few_groups_a_month_keep_every_local_month(spark):
    times = spark.sql("select explode(sequence(timestamp_ntz'2015-12-28 00:30:00', timestamp_ntz'2016-03-04 00:30:00', "
                      "interval 1 hour)) as ts").withColumn("at", shifted_together("ts"))
    month = lambda c, h: F.date_format(shift_hours(c, h), "yyyy-MM")
    shifted = times.select("*", F.explode(F.sequence(F.lit(-18), F.lit(18))).alias("h"))
    assert shifted.where(month("ts", F.col("h")) != month("at", F.col("h"))).count() == 0
    january = times.where(F.date_format("ts", "yyyy-MM") == "2016-01")
    assert january.count() == 744 and january.select("at").distinct().count() <= 49
