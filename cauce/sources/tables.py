"""Declared schemas of the raw input tables and a typed reader for them.

Reading with a declared schema (rather than trusting whatever a file
carries) makes a drifted export fail at the scan instead of deep inside a
job, and lets Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _F, _D = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "athletes": _schema(("email", _S), ("full_name", _S), ("country", _S)),
    "run_log": _schema(("email", _S), ("heart_rate", _I), ("distance_m", _I), ("climb_m", _I),
                       ("active_minutes", _I), ("session_date", _S), ("synced_at", _TS)),
    "swim_log": _schema(("email", _S), ("heart_rate", _I), ("distance_m", _I), ("strokes", _I),
                        ("active_minutes", _I), ("session_date", _S), ("synced_at", _TS)),
    "receipt_files": _schema(("file_name", _S), ("content", _S)),
    "game_catalog": _schema(("title", _S), ("release_date", _S), ("developer", _S), ("publisher", _S),
                            ("genres", _S), ("product_rating", _S), ("user_score", _F),
                            ("user_ratings_count", _I), ("platforms_info", _S)),
    "game_sales": _schema(("img", _S), ("game_title", _S), ("console", _S), ("genre", _S),
                          ("game_publisher", _S), ("developer", _S), ("critic_score", _F),
                          ("total_sales", _F), ("na_sales", _F), ("jp_sales", _F), ("pal_sales", _F),
                          ("other_sales", _F), ("release_date", _S), ("last_update", _S)),
    "pets": _schema(("pet_id", _L), ("pet_type", _S), ("breed", _S), ("age_months", _I), ("color", _S),
                    ("size", _S), ("weight_kg", _F), ("vaccinated", _I), ("health_condition", _I),
                    ("days_in_shelter", _I), ("adoption_fee", _I), ("previous_owner", _I),
                    ("adoption_status", _S)),
    "houses": _schema(("house_id", _S), ("sale_date", _S), ("price", _S), ("bedrooms", _I),
                      ("bathrooms", _F), ("sqft_living", _I), ("sqft_lot", _I), ("floors", _S),
                      ("waterfront", _I), ("view", _I), ("condition", _I), ("grade", _I),
                      ("sqft_above", _I), ("sqft_basement", _I), ("yr_built", _I), ("yr_renovated", _I),
                      ("zipcode", _S), ("lat", _F), ("long", _F)),
    "wine_samples": _schema(("sample_id", _L), ("fixed_acidity", _D), ("volatile_acidity", _D),
                            ("citric_acid", _D), ("residual_sugar", _D), ("chlorides", _D),
                            ("free_sulfur_dioxide", _D), ("total_sulfur_dioxide", _D), ("density", _D),
                            ("ph", _D), ("sulphates", _D), ("alcohol", _D), ("quality", _I)),
    "press_runs": _schema(("run_id", _L), ("size", _S), ("batch_no", _S), ("part_name", _S),
                          ("process_entity", _S), ("tank_temperature", _D), ("pump_speed", _D),
                          ("pump_flow", _D), ("resistance_check", _I), ("mass_end_run", _S),
                          ("tank_change_period", _S), ("group_index", _I), ("start_mass", _D),
                          ("final_mass", _D), ("qty_removed", _D), ("percent_removed", _D),
                          ("unit_disposition", _S), ("broken", _S), ("inspection_score", _D),
                          ("end_run_at", _TS), ("submitter", _S)),
    "grey_images": _schema(("image_id", _L), ("label", _I), ("split", _S),
                           ("pixels", T.ArrayType(_I, True))),
    "audio_clips": _schema(("clip_id", _L), ("sample_rate", _I), ("device", _S),
                           ("samples", T.ArrayType(_F, True))),
}

WINE_MEASUREMENTS = ("fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
                     "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared types.

    Declared columns that the file lacks are left out rather than filled with
    nulls, so a job that needs one fails and names it."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    path = table_path(base_dir, name)
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(T.StructType([f for f in SCHEMAS[name].fields if f.name in present])).parquet(path)
