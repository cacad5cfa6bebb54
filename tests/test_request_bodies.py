"""Tests that request bodies are parsed strictly and numbers are not rounded. The malformed bodies are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, isnotnull

from ovenbird.functions.numbers import to_number, to_exact_int
from ovenbird.operators.verdicts import parse_json_fields, body_field, with_parsed_body
from ovenbird.plans import catalog, quality
from ovenbird.sources.snapshots import Snapshot
from tests.support.compare import collect_rows
from tests.support.tables import make_ingredient, make_recipe, make_request

pytestmark = pytest.mark.side_by_side


def test_body_must_be_single_well_formed_json_object(spark):
    body = '{"nombre": "x"}'
    valid_bodies = [
        body,
        f" \n{body}\t",
        '{"end": 1, "other": {"a": [1, {}]}, "nombre": "x"}',
    ]
    suffixes = (
        " junk{",
        " junk",
        "}",
        "]}",
        ",",
        body,
        f",{body}",
        ', {"end": ""}]}',
        '], "values": [' + body,
    )
    invalid_bodies = [
        *(body + suffix for suffix in suffixes),
        body[:-1],
        '{"nombre": "x", "a": [1',
        f"[{body}]",
    ]
    invalid_bodies += [
        json.dumps(body),
        "{'nombre': 'x'}",
        '{"nombre": "x",}',
        '{"nombre": "x", "a": tru}',
    ]
    invalid_bodies += ["null", "", None]
    parsed_df = with_parsed_body(
        spark.createDataFrame(zip(valid_bodies + invalid_bodies), "cuerpo string")
    )
    rows = parsed_df.select(
        "cuerpo",
        isnotnull("body"),
        body_field("nombre"),
        parse_json_fields("cuerpo")["nombre"],
    ).collect()
    assert {text: tuple(values) for text, *values in rows} == {
        **dict.fromkeys(valid_bodies, (True, "x", "x")),
        **dict.fromkeys(invalid_bodies, (False, None, None)),
    }


def test_double_encoded_ingredient_list_or_line_is_rejected_and_not_saved(
    spark, shop, tmp_path
):
    line = {"ingrediente_id": 1, "cantidad_requerida": 2, "note": 'says "{"'}

    def make_create_request(seq: int, lines, suffix: str = "") -> dict:
        body = {
            "nombre": f"R{seq}",
            "tipo_pizza": f"T{seq}",
            "tamano": "GRANDE",
            "precio_base": 9,
        }
        return make_request(
            seq, "recipe.create", json.dumps(body | {"ingredientes": lines}) + suffix
        )

    payloads = [[line], json.dumps([line]), [json.dumps(line), line], [[line], None, 5]]
    requests = [
        *(make_create_request(seq, lines) for seq, lines in enumerate(payloads)),
        make_create_request(4, [line], " junk{"),
    ]
    data_dir = shop(ingredientes=[make_ingredient(1)], solicitudes=requests)
    assert collect_rows(quality.validate_recipe_requests(spark, data_dir)) == [
        (0, True, "", 0),
        (1, False, "ingredientes", 0),
        (2, False, "ingredientes", 1),
        (3, False, "ingredientes", 3),
        (4, False, "nombre,tipo_pizza,tamano,precio_base,ingredientes", 0),
    ]
    catalog.save_recipes(spark, data_dir, str(tmp_path))
    assert collect_rows(Snapshot.open(spark, str(tmp_path))["recetas"], "nombre") == [
        ("R0",)
    ]


def test_integer_check_uses_unrounded_value(spark):
    cases = {
        " -2.000 ": (-2, -2),
        "1.5e1": (15, 15),
        "1200E-2": (12, 12),
        "1250e-2": (None, 12.5),
        "1e0001": (10, 10),
        "1.0000000000000000001": (None, 1),
        "0e99999999999": (0, 0),
        "1e-2000000000": (None, 0),
        "1e2147483647": (None, None),
        "9223372036854775808": (None, 2**63),
        "1d": (None, None),
    }
    df = spark.createDataFrame(zip(cases), "text string")
    rows = df.select(
        "text", to_exact_int(col("text")), to_number(col("text"))
    ).collect()
    assert {text: tuple(values) for text, *values in rows} == cases
