"""Named queries over a directory of tables, each called as `query(spark, data_dir)`.

`data_dir` is read-only. Queries write to `work_dir`, using their own copy of any table they
modify. If `work_dir` is omitted, output is temporary and lasts until the application exits.
"""

from stationflow.plans.archives import (
    backfill_dropped_fields,
    compact_archive,
    recover_from_archive,
    replay_archive,
    republish_unsent,
)
from stationflow.plans.audits import (
    approx_flooding_stations,
    archive_key_audit,
    cast_loss_report,
    city_agreement,
    city_neighbour_check,
    copied_feed_groups,
    equivalent_city_names,
    fetch_failure_report,
    implausible_readings,
    late_message_report,
    message_schema_drift,
    misdirected_stations,
    neighbour_correlation,
    network_outages,
    observation_staleness,
    operation_id_conflicts,
    reconcile_archive_topic_table,
    refusal_rate_report,
    reporting_gaps,
    service_forecast_errors,
    station_completeness,
    stuck_feed_runs,
    temperature_spikes,
    unknown_station_report,
)
from stationflow.plans.collection import (
    collect_observations,
    collect_to_table,
    collection_task_retries,
    fetch_with_retry,
    poll_live_stations,
    poll_recorded_stations,
    station_requests,
)
from stationflow.plans.models import (
    climate_clusters,
    daily_cycle_fit,
    missing_icon_prediction,
    rain_nowcast,
    sensor_fault_scores,
    station_bias_estimate,
    temperature_forecast,
)
from stationflow.plans.streams import (
    stream_country_hourly,
    stream_current_conditions,
    stream_deduplicate,
    stream_pressure_drop_alerts,
    stream_reporting_sessions,
    stream_silent_stations,
    stream_sliding_wind,
    stream_unarchived_messages,
)
from stationflow.plans.upkeep import (
    append_operations,
    approx_distinct_coverage,
    create_weather_tables,
    deduplicate_weather_data,
    export_observations,
    quality_controlled_readings,
    refresh_daily_summary,
    register_cities,
    upsert_stations,
)
from stationflow.plans.weather import (
    approx_weather_percentiles,
    calibration_effect,
    city_degree_days,
    daily_mean_wind,
    daily_station_summary,
    geography_rollup,
    heat_and_frost_spells,
    hourly_series_filled,
    latest_conditions,
    observations_with_geography,
    observations_with_last_operation,
    operations_with_station,
    provider_tenures,
    rain_events,
    rolling_day_stats,
    temperature_anomalies,
    twin_columns_filled,
    warmest_cities,
    wind_rose,
)

__all__ = sorted(name for name, value in globals().items() if callable(value))
