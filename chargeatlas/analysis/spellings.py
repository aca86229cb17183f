"""Entity resolution for city names, so spelling variants do not split a city's totals and rank.

Spellings that differ only in accents, punctuation, whitespace or abbreviation share a normalized
``name``. A rare name is then fuzzy-matched to a common one that is one typo away and in the same
area; distinct towns with similar names stay separate.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    mode,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from chargeatlas.functions.columns import ColumnOrName
from chargeatlas.functions.sphere import has_valid_coordinates
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.storage.scratch import materialize, successive_tables

# Regex patterns for place-name abbreviations, mapped to their expansions.
ABBREVIATIONS = {
    r"^N(?= )": "NORTH",
    r"^S(?= )": "SOUTH",
    r"^E(?= )": "EAST",
    r"^W(?= )": "WEST",
    r"\bST(?= )": "SAINT",
    r"\bFT\b": "FORT",
    r"\bMT\b": "MOUNT",
    r"\bHTS\b": "HEIGHTS",
    r"\bJCT\b": "JUNCTION",
    r"\bSPGS\b": "SPRINGS",
}

# Accented uppercase Latin letters, mapped to their base letters by Unicode decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.isupper() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}

# In shorter names, a single edit too often produces another valid name.
_MIN_CORRECTION_LENGTH = 5
# A name used by several stations is a typo only if its match is at least this many times as common.
_MIN_FREQUENCY_RATIO = 5
# Names are in the same area if their modal coordinates are within this many tenths of a degree.
_SAME_AREA_TENTHS = 7


def normalize_city_name(city: ColumnOrName) -> Column:
    """Strip accents and punctuation from an uppercase city name and expand its abbreviations."""
    unaccented = translate(
        city, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = regexp_replace(
        unaccented, r"[\p{InCombiningDiacriticalMarks}'\p{Pf}]", ""
    )
    name = trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    for pattern, expansion in ABBREVIATIONS.items():
        name = regexp_replace(name, pattern, expansion)
    return name


def _spelling_sort_key() -> Column:
    """Build a sort key that puts the most likely correct spelling first.

    Sorts by descending station count. Ties go to fewer doubled letters, then to the longer name,
    because duplicated and omitted letters are likely typos.
    """
    doubled_letters = regexp_count("name", lit(r"(.)\1"))
    return array(-col("stations"), doubled_letters, -length("name"))


def _build_candidate_blocks(names: DataFrame) -> DataFrame:
    """Group a state's ``names`` into blocks that match after deleting at most one letter each.

    Any two names one typo apart share a block, so only names within a block need comparing. Each
    name in a block is the same string plus at most one letter, so the alphabet bounds the block
    size. Differences in digits are never treated as typos.
    """
    deletion_hash = "i -> xxhash64(concat(left(name, i), substr(name, i + 2)))"
    variant_hashes = (
        f"array_distinct(transform(sequence(0, length(name)), {deletion_hash}))"
    )
    blocking_keys = ["rest", "state", "digits"]
    candidate = struct(
        _spelling_sort_key().alias("doubt"), "name", "stations", "north", "east"
    )
    return (
        names.filter(length("name") >= _MIN_CORRECTION_LENGTH)
        .selectExpr("*", r"regexp_replace(name, r'\D', '') AS digits")
        .selectExpr("*", f"explode({variant_hashes}) AS rest")
        .withColumn("sharing", count("*").over(Window.partitionBy(*blocking_keys)))
        .filter("sharing > 1")
        .groupBy(*blocking_keys)
        .agg(collect_list(candidate).alias("names"))
    )


def _is_typo_of(source: Column, target: Column) -> Column:
    """Check whether ``source`` is a plausible typo of ``target``.

    A typo is a single inserted, deleted, substituted or moved letter.
    """

    def sort_letters(candidate: Column) -> Column:
        return sort_array(split(candidate["name"], ""))

    is_single_edit = (levenshtein(source["name"], target["name"], 1) == 1) | (
        sort_letters(source) == sort_letters(target)
    )
    distance = greatest(
        *[F.abs(source[axis] - target[axis]) for axis in ("north", "east")]
    )
    is_rare = target["stations"] >= _MIN_FREQUENCY_RATIO * source["stations"]
    # Without coordinates, rely on frequency alone. With them, the names must be in the same area,
    # and a name used by a single station also qualifies.
    is_plausible = when(distance.isNull(), is_rare).otherwise(
        (distance <= _SAME_AREA_TENTHS) & (is_rare | (source["stations"] == 1))
    )
    return (target < source) & is_plausible & is_single_edit


def _find_corrections(names: DataFrame) -> DataFrame:
    """Map each likely typo to its most frequent matching name, returned in ``meant``."""
    best_match = array_min(
        F.filter("names", lambda target: _is_typo_of(col("slip"), target))
    )
    return (
        _build_candidate_blocks(names)
        .withColumn("slip", explode("names"))
        .groupBy("state", "slip.name")
        .agg(F.min(best_match)["name"].alias("meant"))
        .filter("meant IS NOT NULL")
    )


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve transitive corrections by pointer jumping, halving every chain on each iteration."""
    with successive_tables() as checkpoint:
        while True:
            corrections = checkpoint(corrections)
            next_hops = corrections.toDF("state", "meant", "further")
            joined = skew_safe_join(corrections, next_hops, ["state", "meant"])
            if joined.filter("further IS NOT NULL").isEmpty():
                return materialize(corrections)
            corrections = joined.selectExpr(
                "state", "name", "coalesce(further, meant) AS meant"
            )


def _aggregate_spellings(stations: DataFrame) -> DataFrame:
    """Compute the station count, modal coordinates and normalized name of each city spelling."""

    def modal_bin(column: str) -> Column:
        return mode(
            when(has_valid_coordinates(), floor(col(column) * 10)), deterministic=True
        )

    return (
        stations.groupBy("state", "city")
        .agg(
            count("*").alias("stations"),
            modal_bin("latitude").alias("north"),
            modal_bin("longitude").alias("east"),
        )
        .withColumn("name", normalize_city_name("city"))
    )


def resolve_spellings(stations: DataFrame) -> DataFrame:
    """Return one row per state and staged city, mapped to its canonical ``resolved_city``.

    The canonical city is the most frequent spelling of the corrected name. ``match_type`` is
    ``same``, ``format`` or ``typo``, and ``resolved_stations`` is the station count across all
    of the city's spellings.
    """
    spellings = materialize(_aggregate_spellings(stations))
    names = materialize(
        spellings.groupBy("state", "name")
        .agg(
            F.sum("stations").alias("stations"),
            expr("min((-stations, city, north, east)) AS commonest"),
        )
        .select(
            "state",
            "name",
            "stations",
            "commonest.city",
            "commonest.north",
            "commonest.east",
        )
    )
    mappings = skew_safe_join(
        names, _resolve_correction_chains(_find_corrections(names)), ["state", "name"]
    ).selectExpr("state", "name", "stations", "city", "coalesce(meant, name) AS meant")
    cities = mappings.groupBy("state", "meant").agg(
        expr("max(if(name = meant, city, NULL)) AS resolved_city"),
        F.sum("stations").alias("resolved_stations"),
    )
    resolved = skew_safe_join(
        mappings.select("state", "name", "meant"), cities, ["state", "meant"]
    )
    return skew_safe_join(spellings, resolved, ["state", "name"]).selectExpr(
        "state",
        "city",
        "resolved_city",
        "CASE WHEN city <=> resolved_city THEN 'same' WHEN name = meant THEN 'format'"
        " ELSE 'typo' END AS match_type",
        "stations",
        "resolved_stations",
    )
