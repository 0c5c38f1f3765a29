from __future__ import annotations

import pytest

from colsift.sources import csv
from colsift.sources.csv import CsvInput
from colsift.sources.lines import parse_rows, read_lines
from tests.support.frames import rows, sorted_rows


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_fields_verbatim_and_tolerates_ragged_rows(spark, tmp_path, multiline):
    # Synthetic data, including one row with too few fields and one with too many.
    (tmp_path / "in.csv").write_text(
        'a,b.c\n 1 ,"x, ""y"""\nback\\,NA\nshort\n1,2,3\n,""\n'
    )
    df = CsvInput(spark, str(tmp_path), multiline=multiline).rows()
    assert df.dtypes == [("a", "string"), ("b.c", "string")]
    assert rows(df) == [
        (" 1 ", 'x, "y"'),
        ("back\\", "NA"),
        ("short", None),
        ("1", "2"),
        (None, None),
    ]


@pytest.mark.parametrize("is_split", [False, True])
def test_malformed_line_parsing_is_independent_of_splits(
    spark, tmp_path, request, is_split
):
    if is_split:
        request.getfixturevalue("small_splits")
    # Synthetic data with an unclosed quote, blank lines and mixed line endings (LF, CRLF, CR).
    block = '1,"open,\n   \n2,a\r\n\n3,5" disk\r4,"x""y"\n'
    (tmp_path / "in.csv").write_bytes(("k,v\n" + block * 250).encode())
    source = CsvInput(spark, str(tmp_path))
    expected = [("1", "open,"), ("2", "a"), ("3", '5" disk'), ("4", 'x"y')] * 250
    assert sorted_rows(source.rows()) == sorted(expected)
    assert source.rows().count() == 1000
    assert rows(source.head(502)) == expected[:502]
    assert (source.rows().rdd.getNumPartitions() > 1) == is_split


def test_multiline_mode_reads_quoted_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n5" disk,"one\n""two"",\n"\nlast,""\n')
    source = CsvInput(spark, str(tmp_path), multiline=True)
    assert rows(source.rows()) == [('5" disk', 'one\n"two",\n'), ("last", None)]
    assert rows(source.head(1)) == rows(source.rows())[:1]


@pytest.mark.parametrize("n_strays", [1, 2])
def test_multiline_mode_raises_on_unclosed_quote(spark, tmp_path, n_strays):
    (tmp_path / "in.csv").write_text("k,v\n" + '1,"open\n2,swallowed\n' * n_strays)
    with pytest.raises(Exception, match="never closed|Unescaped quote"):
        CsvInput(spark, str(tmp_path), multiline=True).rows().collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, multiline):
    (tmp_path / "1.csv").write_text("k,v\n1,a\n")
    (tmp_path / "2.csv").write_text("v,k\nb,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        CsvInput(spark, str(tmp_path), multiline=multiline).rows().collect()


def test_blank_and_duplicate_column_names_are_made_unique(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",a,A\n1,2,3\n")
    first_row = CsvInput(spark, str(tmp_path)).rows().first()
    assert first_row.asDict() == {"_c0": "1", "a1": "2", "A2": "3"}
    (tmp_path / "same.csv").write_text(",a,A\r\n4,5,6\r\n")
    assert CsvInput(spark, str(tmp_path)).rows().count() == 2
    (tmp_path / "other.csv").write_text("a,,A\n7,8,9\n")
    with pytest.raises(ValueError, match="different headers"):
        CsvInput(spark, str(tmp_path)).rows()


@pytest.mark.parametrize("split_bytes", [1, csv.SPLIT_BYTES])
@pytest.mark.usefixtures("small_splits")
def test_head_reads_files_in_path_order(spark, tmp_path, monkeypatch, split_bytes):
    monkeypatch.setattr(csv, "SPLIT_BYTES", split_bytes)
    # The largest file sorts last by path, but Spark would read it first by default.
    for name, numbers in {
        "a 1": range(3),
        "b": [],
        "c": range(3, 7),
        "d": range(7, 99),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "n,other\n" + "".join(f"{n},x\n" for n in numbers)
        )
    source = CsvInput(spark, str(tmp_path), ["n"], multiline=False)
    for limit in (2, 5, 500):
        assert sorted(int(n) for (n,) in rows(source.head(limit))) == list(
            range(min(limit, 99))
        )


def test_rejects_unknown_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="unknown columns: z"):
        CsvInput(spark, str(tmp_path), ["a", "z"]).rows()


def test_each_line_is_parsed_independently(spark, tmp_path):
    # Synthetic data; lines 5 and 6 are deliberately malformed.
    lines = [
        "h1,h2",
        'NA,"a,""b"""',
        "   ",
        '"",',
        'x"y,1',
        '"open,1',
        " pad\\",
        "1,2,3",
        "",
    ]
    (tmp_path / "a+b c.csv").write_text("\r\n".join(lines))
    parsed_df = parse_rows(read_lines(spark, str(tmp_path)), ["c1", "c2"])
    assert set(rows(parsed_df, "file_name")) == {("a+b c.csv",)}
    assert sorted_rows(parsed_df.drop("file_name")) == [
        (2, "NA", 'a,"b"', "ok"),
        (4, None, None, "ok"),
        (5, None, None, "broken"),
        (6, None, None, "broken"),
        (7, " pad\\", None, "short"),
        (8, "1", "2", "long"),
    ]


@pytest.mark.usefixtures("small_splits")
def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 501)))
    expected = [
        (name, number, str(number)) for name in "ab" for number in range(1, 501)
    ]
    assert sorted_rows(read_lines(spark, str(tmp_path))) == expected


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    (tmp_path / "long.csv").write_text('h\n"' + 'a""' * 100_000 + '"' + ",b" * 100_000)
    parsed_df = parse_rows(read_lines(spark, str(tmp_path)), ["c1"])
    assert rows(parsed_df, "c1", "shape") == [('a"' * 100_000, "long")]
