"""Registries of the queries, dashboards and streaming jobs that the CLI can run by name."""

from gustline.models import (
    attribution,
    classifier,
    effects,
    linear,
    regimes,
    wind_correction,
)
from gustline.operators import airports, documents, forecasts, resize, scoring
from gustline.plans import history
from gustline.reports import (
    dashboards,
    estimates,
    feed,
    fidelity,
    forecast_skill,
    raw_files,
    schema_drift,
    snapshots,
    spatial,
    storms,
    timelines,
)
from gustline.streaming.curation import LandingCuration
from gustline.streaming.dashboards import DelayDistribution, SlidingSeverity
from gustline.streaming.forecasts import DelayAlerts, LatestForecasts
from gustline.streaming.outages import FeedOutages
from gustline.streaming.responses import ResponseFeed

_QUERIES = (
    documents.flatten_hourly,
    airports.airport_lookup,
    scoring.score_severity,
    scoring.score_delays,
    resize.jitter_replicas,
    resize.expand_to_target,
    resize.cap_to_target,
    forecasts.latest_forecast_per_hour,
    history.forecast_revisions_since,
    dashboards.delay_distribution_by_airport,
    dashboards.delay_summary_by_airport,
    dashboards.cumulative_delay_by_weather,
    dashboards.running_delay_by_weather,
    dashboards.wind_band_severity,
    dashboards.wind_delay_correlation,
    dashboards.wind_delay_density,
    dashboards.dashboard_cube,
    dashboards.worst_airports_per_day,
    estimates.approx_delay_quantiles,
    estimates.approx_airport_hour_coverage,
    estimates.stratified_dashboard_sample,
    feed.fetch_health_by_day,
    feed.airports_due_for_fetch,
    fidelity.synthetic_fidelity,
    forecast_skill.forecast_error_by_lead,
    forecast_skill.day_ahead_warning_skill,
    forecast_skill.wind_sensitivity,
    raw_files.select_landing_files,
    raw_files.landing_lateness_by_day,
    raw_files.hidden_weather_conditions,
    raw_files.raw_to_delay_distribution,
    schema_drift.landing_schema_drift,
    snapshots.provenance_by_run,
    snapshots.diff_latest_runs,
    snapshots.audit_curated_runs,
    snapshots.vet_latest_run,
    spatial.nearest_airport_recovery,
    spatial.neighbour_delay_overlap,
    spatial.diversion_alternates,
    storms.storm_systems,
    timelines.local_hour_delay_profile,
    timelines.coverage_gaps,
    timelines.delay_spells,
    timelines.rolling_delay_24h,
    timelines.fill_missing_wind,
    attribution.delay_driver_attribution,
    classifier.delay_classifier,
    effects.airport_weather_effects,
    linear.delay_linear_model,
    regimes.weather_regimes,
    wind_correction.wind_forecast_correction,
)

QUERIES = {query.__name__: query for query in _QUERIES}

DASHBOARDS = {
    "delay_distribution_by_airport": dashboards.delay_distribution,
    "delay_summary_by_airport": dashboards.delay_summary,
    "cumulative_delay_by_weather": dashboards.ranked_conditions,
    "running_delay_by_weather": dashboards.running_delay,
    "wind_band_severity": dashboards.wind_bands,
    "wind_delay_correlation": dashboards.wind_correlation,
    "wind_delay_density": dashboards.wind_density,
    "dashboard_cube": dashboards.filter_cube,
    "worst_airports_per_day": dashboards.worst_airports,
    "main_figures": dashboards.main_figures,
}

STREAMS = {
    "curation": LandingCuration,
    "responses": ResponseFeed,
    "outages": FeedOutages,
    "distribution": DelayDistribution,
    "severity": SlidingSeverity,
    "forecasts": LatestForecasts,
    "alerts": DelayAlerts,
}
