from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators import relational as R
from cauce.sources import files


def test_join_dimension_keeps_both_keys(spark):
    a = spark.createDataFrame([("x@a", 1), ("y@a", 2), ("z@a", 3)], "email string, v int")
    b = spark.createDataFrame([("x@a", "X"), ("y@a", "Y"), ("z@a", "Z"), ("w@a", "W")], "correo string, name string")
    out = R.join_dimension(a, b, "email", "correo")
    assert out.count() == 3 and {"email", "correo"} <= set(out.columns)


def test_text_join_lowercases(spark):
    a = spark.createDataFrame([("Zelda", 1)], "title string, n int")
    b = spark.createDataFrame([("ZELDA", "nes")], "game_title string, console string")
    assert R.join_text_key(a, b, "title", "game_title").count() == 1


def test_recode_flag_cast_counts(spark):
    df = spark.createDataFrame([("Yes", "1.5", None), ("No", "x", 3.0), ("Maybe", "2", float("nan"))],
                               "b string, t string, s double")
    rec = R.recode_values(df, "b", {"Yes": "1", "No": "0"})
    assert [r.b for r in rec.collect()] == ["1", "0", "Maybe"]
    flagged = R.flag_rows(df, "high", F.col("s") >= 2, ["s"])
    assert [r.high for r in flagged.collect()] == ["No", "Yes", "No"]
    cast = R.cast_columns(df, {"t": "double"})
    assert [r.t for r in cast.collect()] == [1.5, None, 2.0]
    assert R.filter_compare(df, F.col("s") > 0, ["s"]).count() == 1
    vc = {r.b: r.n for r in R.value_counts(df, "b").collect()}
    assert vc == {"Yes": 1, "No": 1, "Maybe": 1}
    dc = {r.column: r.distinct for r in R.distinct_counts(df, ["b", "s"]).collect()}
    assert dc["b"] == 3


def test_schema_registry_roundtrip(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    reg = files.SchemaRegistry([("people", schema)])
    path = str(tmp_path / "people_2024")
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.csv(path, header=False)
    back = reg.read(spark, path)
    assert sorted(back.collect()) == [(1, "a"), (2, "b")]
    import pytest
    with pytest.raises(KeyError):
        reg.schema_for("/elsewhere/file.csv")


def _bmp(path, rows):
    """Write a 24-bit BMP from rows of (r, g, b) pixels, top row first."""
    import struct
    h, w = len(rows), len(rows[0])
    pad = (4 - (w * 3) % 4) % 4
    body = b"".join(b"".join(bytes((b, g, r)) for r, g, b in row) + b"\0" * pad for row in reversed(rows))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    path.write_bytes(header + info + body)


def test_image_reader_grey_levels(spark, tmp_path):
    _bmp(tmp_path / "a.bmp", [[(255, 255, 255), (0, 0, 0)], [(255, 0, 0), (0, 0, 255)]])
    row = files.read_images(spark, str(tmp_path)).first()
    assert (row.height, row.width) == (2, 2)
    assert row.grey == [255, 0, round(0.299 * 255), round(0.114 * 255)]
