import pytest

from aidlake.operators.rollup import build_aid_rollup
from aidlake.session import settings
from tests.support.compare import assert_same_rows
from tests.support.samples import register

MEASURES = [
    "importo_nominale_totale",
    "num_componenti",
    "num_strumenti",
    "cod_strumenti",
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {"aiuti": [], "componenti": [], "strumenti": []}

    def add_aid(case, components, file="a.xml", cor="1", year=2022):
        """Add an aid. Each component is a list of instrument codes, with an amount of 100 each."""
        rows["aiuti"].append(
            {"anno": year, "car": case, "cor": cor, "file_source": file}
        )
        for index, codes in enumerate(components):
            key = {"anno": year, "id_componente_aiuto": f"{case} {index}"}
            rows["componenti"].append({**key, "car_aiuto": case, "cor_aiuto": cor})
            for code in codes:
                rows["strumenti"].append(
                    {**key, "cod_strumento": code, "importo_nominale": 100}
                )

    add_aid("several parts", [["b", "a"], ["b"]])
    add_aid("no component", [])
    add_aid("no instrument", [[]])
    add_aid("no code", [[None]])
    add_aid("no key", [["a"]], cor=None)
    for copy_index in range(2):
        add_aid("two years", [["a"]], year=2020 + copy_index)
        add_aid("two files", [["a"]], file=f"{copy_index}.xml")
        add_aid("twice in a file", [["a"]])
    return register(spark, **rows)


@pytest.mark.parametrize("single_shuffle", ["true", "false"])
def test_duplicate_join_keys_fan_out_and_null_keys_do_not_match(
    spark, tables, single_shuffle
):
    expected = [
        ("several parts", 300.0, 2, 3, "a|b"),
        ("no component", 0.0, 1, 0, ""),
        ("no instrument", 0.0, 1, 0, ""),
        ("no code", 100.0, 1, 0, ""),
        ("no key", 0.0, 1, 0, ""),
        *[("two years", 100.0, 1, 1, "a")] * 2,
        *[("two files", 400.0, 1, 4, "a")] * 2,
        ("twice in a file", 800.0, 1, 8, "a"),
    ]
    with settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": single_shuffle}
    ):
        assert_same_rows(build_aid_rollup(tables).select("car", *MEASURES), expected)


def test_null_components_can_be_excluded_from_count(tables):
    no_components_df = build_aid_rollup(tables, count_null_component=False).filter(
        "num_componenti = 0"
    )
    assert_same_rows(no_components_df.select("car"), [("no component",), ("no key",)])
