"""Dashboard datasets, computed directly from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.models import counts
from chargeatlas.models import queries as models
from chargeatlas.reports import charts, kpis, rankings, timeline
from chargeatlas.sources.tables import read_table


def gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 states with the most EVs per charging station."""
    return rankings.gap_ranking(counts.state_gaps(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by station count."""
    return rankings.top_states(counts.state_totals(spark, data_dir))


def top_states_charger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DC fast and Level 2 station and port counts for the top 10 states by station count."""
    return rankings.top_states_charger_mix(models.stations_by_state(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by station count."""
    return rankings.top_cities(counts.city_totals(spark, data_dir))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 15 cities by station count."""
    return rankings.top_cities_per_state(counts.city_totals(spark, data_dir))


def dc_fast_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 states with the highest share of DC fast stations."""
    return rankings.dc_fast_penetration(models.stations_by_state(spark, data_dir))


def l2_ports_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 states with the fewest Level 2 ports per station."""
    return rankings.l2_ports_per_station(models.stations_by_state(spark, data_dir))


def open_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by share of open stations, lowest first."""
    return rankings.open_rate_by_state(models.stations_by_state(spark, data_dir))


def region_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by station count and by EVs per station."""
    return rankings.region_rankings(models.stations_by_region(spark, data_dir))


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national station count, EV count and EVs per station, with KPI tile labels."""
    adoption = counts.state_gaps(spark, data_dir)
    return kpis.with_tile_labels(kpis.national_kpis(adoption))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national totals, the mean state density and the number of underserved states."""
    return kpis.overview_kpis(counts.state_gaps(spark, data_dir))


def region_dc_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states in each region that report at least one DC fast port."""
    geography = read_table(spark, data_dir, "dim_geography")
    return kpis.region_dc_coverage(models.stations_by_state(spark, data_dir), geography)


def mean_gap_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of state-level EVs per station, nationally and per region."""
    geography = read_table(spark, data_dir, "dim_geography")
    return kpis.mean_gap_by_region(counts.state_gaps(spark, data_dir), geography)


def density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations per 100,000 residents for the state map."""
    return charts.density_map(counts.state_densities(spark, data_dir))


def adoption_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EV adoption versus station density for the bubble chart."""
    return charts.adoption_scatter(counts.state_gaps(spark, data_dir))


def charger_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of DC fast and Level 2-only stations per state."""
    return charts.charger_breakdown(models.stations_by_state(spark, data_dir))


def state_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each state's drill-down card."""
    return charts.state_detail(models.adoption_vs_infrastructure(spark, data_dir))


def timeline_scrubber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest timeline year and the station total for each slider year."""
    return timeline.timeline_scrubber(models.stations_over_time(spark, data_dir))


def timeline_reveal_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one animation frame per year, containing the growth series up to that year."""
    return timeline.timeline_reveal_frames(models.stations_over_time(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in total stations."""
    return timeline.yoy_growth(models.stations_over_time(spark, data_dir))
