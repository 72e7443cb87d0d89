"""Loading files that carry little about themselves; all files here are made up."""

import pytest

from cauce.sources.csv_layouts import load_unknown_csv, separator_of
from cauce.sources.image_folders import load_labelled_images
from cauce.sources.line_order import join_by_line, read_lines


def write(path, **files):
    path.mkdir(parents=True)
    for name, text in files.items():
        (path / f"{name}.csv").write_text(text, newline="")
    return str(path)


def layout(spark, path, folder):
    return [(r.separator, r.column_name, r.column_type, r.filled, r.numbers, r.total) for r in load_unknown_csv(spark, path, folder).orderBy("position").collect()]


def test_layouts_types_and_conflicts(spark, tmp_path):
    semicolons = write(tmp_path / "a", one='id;name;"price, net";big\n1;"a;b";1.5;1\n2;"c\nd";-2E3;99999999999999999999\n',
                       two='id;name;"price, net";big\n3;7;;\n')
    assert layout(spark, semicolons, f"{tmp_path}/out") == [
        (";", "id", "bigint", 3, 3, 6.0), (";", "name", "string", 3, 1, 7.0), (";", "price, net", "double", 2, 2, -1998.5),
        (";", "big", "double", 2, 2, 1e20)]
    table = spark.read.parquet(f"{tmp_path}/out/table").orderBy("id").collect()
    assert [(r.id, r.name, r["price, net"]) for r in table] == [(1, "a;b", 1.5), (2, "c\nd", -2000.0), (3, "7", None)]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/conflicts").collect())) == [(2, "a;b", 1), (2, "c\nd", 1)]
    bare = write(tmp_path / "b", one="1,,x\n2,,\n")
    assert layout(spark, bare, f"{tmp_path}/out2") == [(",", None, "bigint", 2, 2, 3.0), (",", None, "string", 0, 0, None), (",", None, "string", 1, 0, None)]
    assert layout(spark, write(tmp_path / "c", one=""), f"{tmp_path}/out3") == []
    assert separator_of('"a,b,c";d') == ";" and separator_of("alone") == ","


@pytest.mark.parametrize("short", [0, 2, 5])
def test_lines_meet_by_place(spark, tmp_path, short):
    left = write(tmp_path / "l", a='1.5,"x"\nNaN,"x"\n', b='3.0,""\n', c='4.0," Y\r\nz "\n5.0,"x"\n')
    right = write(tmp_path / "r", a="".join(f'"r{i}"\n' for i in range(short)))
    joined = join_by_line(read_lines(spark, left, {"n": "double", "t": "string"}, "left", f"{tmp_path}/o"),
                          read_lines(spark, right, {"r": "string"}, "right", f"{tmp_path}/o"), f"{tmp_path}/o")
    want = [(1, 1.5, "x"), (2, None, "x"), (3, 3.0, None), (4, 4.0, " Y\r\nz "), (5, 5.0, "x")]
    assert sorted(map(tuple, joined.select("line_no", "n", "t", "r").collect())) == [(*w, f"r{i}" if i < short else None) for i, w in enumerate(want)]
    assert tuple(spark.read.parquet(f"{tmp_path}/o/unmatched").first()) == (5 - short, 0)


def test_damaged_images_are_listed(spark, tmp_path):
    from tests.test_relational import _bmp

    for label, name in (("3", "7"), ("__HIVE_DEFAULT_PARTITION__", "8")):
        (tmp_path / "in" / f"label={label}").mkdir(parents=True)
        _bmp(tmp_path / "in" / f"label={label}" / f"{name}.bmp", [[(10, 20, 30), (0, 0, 0)], [(255, 0, 0), (0, 0, int(name))]])
    (tmp_path / "in" / "label=3" / "9.bmp").write_bytes(b"no image")
    found = load_labelled_images(spark, f"{tmp_path}/in", f"{tmp_path}/bad").orderBy("image_id").collect()
    assert [(r.image_id, r.label, r.pixels) for r in found] == [(7, 3, [18, 0, 76, 1]), (8, None, [18, 0, 76, 1])]
    assert [(r.file_name, r.label) for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [("9.bmp", 3)]
