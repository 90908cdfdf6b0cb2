"""Stages that hand documents on keep columns whose names the operators use."""

from tests.llm.samples import prose

from shelfline.llm import bpe, decontaminate, near_dedup


def test_columns_of_any_name_pass_through(spark):
    text = " ".join(prose(60, 80))
    names = ["made", "made_fields", "dropped_key", "dropped_mark", "leak_key", "leak_hash", "component", "node"]
    rows = [(i, body, *names) for i, body in enumerate([text, text, " ".join(prose(61, 80)), None])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(1, " ".join(prose(61, 30)))], "item_id long, text string")
    left = decontaminate.without_leaks(near_dedup.keep_one(docs), benchmark)
    assert left.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in left.collect()) == [tuple(names)] * 2
    assert bpe.with_token_ids(docs).columns == ["doc_id", *names, "ids", "n_tokens"]


def test_words_are_remembered_within_a_limit():
    made = []
    memory = bpe.Remembered(lambda key: made.append(key) or key * 2, limit=1000)
    for _ in range(3):
        assert [memory[str(i)] for i in range(40)] == [str(i) * 2 for i in range(40)]
    assert len(made) > 40 and len(memory) + len(memory.older) <= 12
