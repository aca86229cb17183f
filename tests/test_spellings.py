import random

import pytest

from chargeatlas.analysis.queries import resolve_city_spellings
from chargeatlas.analysis.spellings import resolve_spellings
from tests.support import assert_rows, make_df, collect_rows, run_statement

_SCHEMA = "state string, city string, latitude double, longitude double"


def test_merges_spelling_variants_but_not_distinct_cities(spark):
    # Synthetic cities with deliberate misspellings: (city, count, latitude, resolved, match type).
    cases = [
        ("SAINT ÉLAN", 20, 40, "SAINT ÉLAN", "same"),
        ("ST. ÉLAN", 3, 40, "SAINT ÉLAN", "format"),
        ("SAINT  E\N{COMBINING ACUTE ACCENT}LAN\xa0", 2, 40, "SAINT ÉLAN", "format"),
        ("SAINT ELAN\t", 1, None, "SAINT ÉLAN", "format"),
        ("SAINT ELNA", 2, 40.1, "SAINT ÉLAN", "typo"),
        ("ST ELLAN", 1, None, "SAINT ÉLAN", "typo"),
        ("SAINT ELLAAN", 1, 40, "SAINT ELLAAN", "same"),
        ("SAINT ELNNA", 1, 40, "SAINT ÉLAN", "typo"),
        ("SAINT ALAN", 2, 44, "SAINT ALAN", "same"),
        ("SAINT OLAN", 12, 40, "SAINT OLAN", "same"),
        ("NORTH SAINT ÉLAN", 2, 40, "NORTH SAINT ÉLAN", "same"),
        ("N ST ELAN", 1, 40, "NORTH SAINT ÉLAN", "format"),
        ("SECTOR 1", 9, 40, "SECTOR 1", "same"),
        ("SECTOR 2", 1, 40, "SECTOR 2", "same"),
        ("RYE", 9, 40, "RYE", "same"),
        ("RYA", 1, 40, "RYA", "same"),
        ("東京", 2, 40, "東京", "same"),
        ("", 2, 40, "", "same"),
        (None, 2, 40, None, "same"),
    ]
    stations = [("AA", city, lat, -100) for city, n, lat, *_ in cases for _ in range(n)]
    other_state_stations = [(state, "SAINT ELNA", 40, -100) for state in ("BB", None)]
    result = resolve_spellings(make_df(spark, _SCHEMA, stations + other_state_stations))
    assert_rows(
        result.drop("resolved_stations"),
        [
            ("AA", city, resolved, match_type, n)
            for city, n, _, resolved, match_type in cases
        ]
        + [(state, city, city, "same", 1) for state, city, *_ in other_state_stations],
    )
    assert collect_rows(result.filter("city = 'ST. ÉLAN'"), "resolved_stations") == [
        (30,)
    ]


def test_frequency_tie_resolves_to_more_likely_spelling(spark):
    # Each synthetic city appears once spelled correctly and once with a doubled or dropped letter.
    corrections = {"MELKEEVYSTON": "MELKEVYSTON", "WENDANRDGE": "WENDANRIDGE"}
    stations = [("AA", city, 40, -100) for pair in corrections.items() for city in pair]
    result = resolve_spellings(make_df(spark, _SCHEMA, stations)).filter(
        "match_type = 'typo'"
    )
    assert dict(collect_rows(result, "city", "resolved_city")) == corrections


def test_corrects_typos_injected_into_real_city_names(spark, data_dir):
    rng = random.Random(7)
    stations = [
        (row["state"], row["city"], row["latitude"], row["longitude"])
        for row in sorted(run_statement("located_stations", data_dir), key=str)
    ]
    large_cities = {
        (row["state"], row["city"])
        for row in run_statement("stations_by_city", data_dir)
        if row["city"] and row["total_stations"] >= 5
    }
    corrections = {}
    for state, city, *coords in rng.sample(
        [s for s in stations if s[:2] in large_cities], 200
    ):
        pos = rng.randrange(len(city) - 4, len(city) - 1)
        # Inject a synthetic typo: a deletion, duplication, substitution or transposition.
        replacement = rng.choice(
            [city[pos], city[pos] + city[pos : pos + 2], "Q" + city[pos + 1]]
        )
        replacement = rng.choice(
            [replacement, replacement, replacement, city[pos + 1] + city[pos]]
        )
        typo = city[:pos] + replacement + city[pos + 2 :]
        corrections[state, typo] = city
        stations.append((state, typo, *coords))

    result = collect_rows(resolve_spellings(make_df(spark, _SCHEMA, stations)))
    resolved = {(state, city): name for state, city, name, *_ in result}
    corrected_count = sum(resolved[key] == city for key, city in corrections.items())
    assert corrected_count >= 0.97 * len(corrections)
    assert all(resolved[key] == key[1] for key in large_cities)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_preserves_every_spelling_and_its_station_count(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = resolve_city_spellings(spark, input_dir)
    cities = run_statement("stations_by_city", input_dir)
    assert_rows(
        result.selectExpr("state", "city", "stations AS total_stations"), cities
    )
    merged = set(collect_rows(result, "state", "resolved_city", "resolved_stations"))
    assert sum(total for *_, total in merged) == sum(
        city["total_stations"] for city in cities
    )
