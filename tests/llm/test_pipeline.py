from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_stays(spark):
    """Copies share an id, have none or have their own; a row stays for its own text, not for its id."""
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(30)) for w in "abcd")
    rows = [(1, one), (1, one), (None, two), (None, two), (5, three), (4, three), (None, three), (4, four), (3, one + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(1, one), (None, two), (4, three), (4, four)]
