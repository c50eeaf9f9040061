"""How the fields of landed lines change from batch to batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.landing import with_parsed
from clickpulse.sources.landing import spread

LABEL_TIME = "dd-MM-yyyy_HH"


def batch_schema_drift(lines: DataFrame) -> DataFrame:
    """Per batch, every key with the types of its values and the lines that have them.

    Lines that are one JSON object count; keys are the object's own, byte for
    byte.  A type is string, number, boolean, null, object or array.

    Returns batch, key, type, lines, objects (all lines of the batch that
    count) and is_new (no earlier batch, by the day and hour of its label, has
    the key with that type).
    """
    objects = with_parsed(spread(lines)).where("reason IS NULL OR reason = 'duplicate_key'")

    def typed(pair: Column) -> Column:
        shape = F.regexp_extract(F.schema_of_variant(pair["value"]), "^[A-Z]+", 0)
        plain = F.when(shape.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(shape)).otherwise("number")
        return F.struct(pair["key"].alias("key"), F.when(shape == "VOID", "null").otherwise(plain).alias("type"))

    pairs = F.transform(F.map_entries(F.from_json("line", "map<string,variant>")), typed)
    # A pair without a key stands for the line itself.
    line = F.struct(F.lit(None).cast("string").alias("key"), F.lit("line").alias("type"))
    counted = (
        objects.select("batch", F.explode(F.concat(F.array(line), F.array_distinct(pairs))).alias("pair"))
        .groupBy("batch", "pair.key", "pair.type")
        .agg(F.count("*").alias("lines"))
    )
    per_batch = counted.where("key IS NULL").select("batch", F.col("lines").alias("objects"))
    time = F.try_to_timestamp("batch", F.lit(LABEL_TIME))
    fields = counted.where("key IS NOT NULL").withColumn("time", time)
    first = fields.groupBy("key", "type").agg(F.min("time").alias("first"))
    return (
        fields.join(per_batch, "batch")
        .join(first, ["key", "type"])
        .select("batch", "key", "type", "lines", "objects", (F.col("time") == F.col("first")).alias("is_new"))
    )
