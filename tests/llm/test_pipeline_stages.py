"""What the stages that drop documents do with odd rows."""

import corpus_pipeline


def test_near_duplicates_go_and_other_columns_stay(spark):
    words = " ".join(f"word{n}" for n in range(300))
    rows = [(3, words, "row 3", "a", 1), (1, words, "row 1", "b", 2), (1, "other text with id one again", "row 1b", "c", 3),
            (2, "something else entirely in here", "row 2", None, 4), (None, words, "no id", "d", 5), (4, None, "null", "e", 6), (5, "", "empty", "f", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, kept string, component int")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    # Texts without words are copies of each other, so the one with the smaller id stays.
    assert sorted(r.row for r in found.collect()) == ["no id", "null", "row 1", "row 1b", "row 2"]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), "").collect() == []
