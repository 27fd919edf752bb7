import random

from retail_ops.llm.components import connected_components


def test_long_chains_join_up_and_keep_their_true_size(spark, capsys):
    ids = random.Random(5).sample(range(10_000), 600)
    chains = [ids[:400], ids[400:]]
    links = spark.createDataFrame([link for c in chains for link in zip(c, c[1:])], "a bigint, b bigint")
    found = connected_components(links)
    assert sorted(map(tuple, found.collect())) == sorted((i, min(c)) for c in chains for i in c)
    # the size that Spark plans with does not grow from round to round
    capsys.readouterr()
    found.explain("cost")
    assert "KiB)" in capsys.readouterr().out.split("sizeInBytes=")[1].splitlines()[0]
