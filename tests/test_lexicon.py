from pyspark.sql import functions as F

from revuelens.operators.lexicon import lookup


def test_lookup_finds_each_word_and_nothing_else(spark):
    words = spark.createDataFrame([(f"w{i}", f"v{i}" if i % 7 else None) for i in range(200)], "word string, value string")
    find = lookup(words, "word", "value")
    tokens = [f"w{i}" for i in range(-5, 205)]
    found = spark.createDataFrame([(tokens,)], "tokens array<string>").select(F.transform("tokens", find)).first()[0]
    assert found == [f"v{i}" if 0 <= i < 200 and i % 7 else None for i in range(-5, 205)]


def test_lookup_in_an_empty_lexicon(spark):
    find = lookup(spark.createDataFrame([], "word string, value string"), "word", "value")
    assert spark.createDataFrame([("a",)], "t string").select(find(F.col("t"))).first()[0] is None


def test_lookup_searches_small_maps_only(spark):
    words = spark.range(400).select(F.col("id").cast("string").alias("word"), F.lit("x").alias("value"))
    plan = spark.range(1).select(lookup(words, "word", "value")(F.lit("7")))._jdf.queryExecution().analyzed().toString()
    assert plan.count("map_from_arrays") > 40
