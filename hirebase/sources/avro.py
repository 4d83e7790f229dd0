"""Avro files through Spark's built-in Avro file format.

The short name ``avro`` needs the separate spark-avro package on the class
path; the file format class itself ships with Spark SQL, so it is named in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, avro_schema_json: str) -> None:
    """Write ``df`` to a new folder of Avro files under the given record schema."""
    df.write.format(AVRO_FORMAT).mode("errorifexists").option("avroSchema", avro_schema_json).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
