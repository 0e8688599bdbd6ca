"""CSV loads on small files the tests write themselves."""

import datetime as dt

import pytest

from martforge.sources.csv import load_csv_inferred, load_csv_typed


def _write(tmp_path, name, text, newline="\n"):
    path = tmp_path / name
    path.mkdir()
    (path / "part.csv").write_bytes(text.replace("\n", newline).encode("utf-8"))
    return str(path)


def test_typed_load_keeps_text_and_nulls(spark, tmp_path):
    path = _write(tmp_path, "typed", (
        'id,name,amount,at\n'
        '"a"," Zoë, “café” ",12,2026-01-02 03:04:05.123456\n'
        '"b","",,\n'
    ))
    rows = load_csv_typed(
        spark, path, "id string, name string, amount bigint, at timestamp_ntz", str(tmp_path / "table")).collect()
    assert rows[0]["name"] == " Zoë, “café” "
    assert rows[0]["at"] == dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    assert rows[1]["name"] == "" and rows[1]["amount"] is None and rows[1]["at"] is None


def test_typed_load_fails_on_malformed_value(spark, tmp_path):
    path = _write(tmp_path, "bad", 'id,amount\n"a",12\n"b",twelve\n')
    with pytest.raises(Exception):
        load_csv_typed(spark, path, "id string, amount bigint", str(tmp_path / "table")).select("id").count()


def test_inferred_seed_with_crlf_and_quotes(spark, tmp_path):
    path = _write(tmp_path, "seed", (
        'ID,NAME,COST,PERISHABLE,SKU\n'
        'sp-1,"cups, large",120,True,FD-1\n'
        'sp-2,"say ""hi""",7,False,BV-2\n'
        'sp-3,plain,3,,BV-3\n'
    ), newline="\r\n")
    df = load_csv_inferred(spark, path)
    assert df.dtypes == [("id", "string"), ("name", "string"), ("cost", "int"),
                         ("perishable", "boolean"), ("sku", "string")]
    rows = {r["id"]: r for r in df.collect()}
    assert rows["sp-1"]["name"] == "cups, large" and rows["sp-1"]["perishable"] is True
    assert rows["sp-2"]["name"] == 'say "hi"' and rows["sp-2"]["perishable"] is False
    assert rows["sp-3"]["perishable"] is None and rows["sp-3"]["sku"] == "BV-3"
