import random

from tests.builders import make_df
from touchline.sources import keyed_table
from touchline.sources.keyed_table import KeyedTable

SCHEMA = {"id": "bigint", "value": "string"}


def make_keyed_table(spark, path, base_df=None):
    return KeyedTable(spark, str(path), ["id"], "id bigint, value string", base_df)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_replaces_and_deletes_rows_by_key(spark, tmp_path):
    table = make_keyed_table(
        spark,
        tmp_path,
        make_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]),
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, "x"), (1, "x"), (4, "y")]),
        covered=make_df(spark, SCHEMA, [(1, ""), (2, "")]),
    )
    assert rows_of(table.read()) == [
        (1, "x"),
        (1, "x"),
        (3, "d"),
        (4, "y"),
        (None, "e"),
    ]
    assert rows_of(
        table.rows_of(make_df(spark, SCHEMA, [(1, ""), (1, ""), (4, "")]))
    ) == [(1, "x"), (1, "x"), (4, "y")]
    assert table.rows_of(make_df(spark, SCHEMA, [])).count() == 0


def test_upsert_skips_already_committed_load_id(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    for load_id, value in [(0, "first"), (3, "second"), (3, "replayed")]:
        table.upsert(make_df(spark, SCHEMA, [(1, value)]), load=load_id)
    assert rows_of(table.read()) == [(1, "second")]
    assert rows_of(table.read(before=3)) == [(1, "first")]
    assert rows_of(table.read(before=0)) == []


def test_uncommitted_load_is_ignored_and_overwritten(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    make_df(spark, SCHEMA, [(1, "half written")]).write.parquet(
        str(tmp_path / "000000000000-0")
    )
    assert rows_of(table.read()) == []
    table.upsert(make_df(spark, SCHEMA, [(2, "whole")]))
    assert rows_of(table.read()) == [(2, "whole")]


def test_repeated_upserts_match_dict_reference_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "LOADS_PER_FOLD", 3)
    rng = random.Random(0)
    expected = {key: "base" for key in range(8)}
    table = make_keyed_table(spark, tmp_path, make_df(spark, SCHEMA, expected.items()))
    for load_id in range(10):
        *upserted_keys, deleted_key = rng.sample(range(12), 3)
        expected |= dict.fromkeys(upserted_keys, str(load_id))
        expected.pop(deleted_key, None)
        table.upsert(
            make_df(spark, SCHEMA, [(key, str(load_id)) for key in upserted_keys]),
            make_df(spark, SCHEMA, [(deleted_key, "")]),
        )
        assert rows_of(table.read()) == sorted(expected.items(), key=repr)
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
