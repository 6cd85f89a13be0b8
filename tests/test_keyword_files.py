import json

import pytest

from crisisflow.plans.post_reports import length_histogram, tracking_list_update
from crisisflow.sources.keywords import read_keyword_file, write_keyword_file

POSTS = "id long, keyword string, location string, text string, target int"


def posts(spark, folder, rows):
    spark.createDataFrame(rows, POSTS).write.parquet(f"{folder}/labelled_posts.parquet")


def test_updated_list_and_changes(spark, scratch):
    posts(spark, scratch, [(k, keyword, None, "t", 1) for k, keyword in enumerate(["fire", "fire", "Fire", "oil%20spill", "\U0001f525", "\uff5e", None, ""])] + [(0, "fire", None, "t", 1)])
    with open(f"{scratch}/old.json", "w") as file:
        json.dump({"keywords": ["fire", "oil spill", "fire", "quake"]}, file, indent=2)
    changes = tracking_list_update(spark, scratch, f"{scratch}/old.json", f"{scratch}/new.json")
    assert {tuple(r) for r in changes.collect()} == {
        ("fire", "kept", 2), ("Fire", "added", 1), ("oil%20spill", "added", 1), ("\U0001f525", "added", 1), ("\uff5e", "added", 1), ("oil spill", "dropped", 0), ("quake", "dropped", 0)}
    with open(f"{scratch}/new.json") as file:
        assert json.load(file) == {"keywords": ["Fire", "fire", "oil%20spill", "\uff5e", "\U0001f525"]}
    again = tracking_list_update(spark, scratch, f"{scratch}/new.json", f"{scratch}/newer.json")
    assert {r.change for r in again.collect()} == {"kept"}


def test_a_list_in_use_is_not_overwritten(spark, scratch):
    empty = spark.createDataFrame([], "raw string")
    write_keyword_file(empty, f"{scratch}/list.json")
    assert read_keyword_file(spark, f"{scratch}/list.json").count() == 0
    with pytest.raises(FileExistsError):
        write_keyword_file(empty, f"{scratch}/list.json")


def test_bins_of_posts_of_equal_length(spark, scratch):
    posts(spark, scratch, [(k, None, None, "one two", 1) for k in range(10)] + [(10, None, None, "a b c d e f", 1)])
    assert length_histogram(spark, scratch).count() == 3
